"""Half-open ``[start, end)`` ranges over a document's bytes or words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    sort_array,
    struct,
)

from changeflow.llm.arrays import concat_ranges
from changeflow.llm.tasks import materialize_for_join


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a sorted ``spans`` array to each text, merging overlapping and adjacent spans."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = materialize_for_join(
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
    joined = texts.join(merged, "doc_id", "left")
    return joined.withColumn("spans", coalesce("spans", array()))


def outside_spans_mask(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask over a flattened batch that is true for items outside their text's spans."""
    flat_spans = spans.flatten()
    starts = flat_spans.field("start").to_numpy()
    ends = flat_spans.field("end").to_numpy()
    text_starts = np.repeat(offsets[:-1], pc.list_value_length(spans).to_numpy())
    mask = np.ones(offsets[-1], bool)
    mask[concat_ranges(text_starts + starts, ends - starts)] = False
    return mask
