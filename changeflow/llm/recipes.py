"""Production settings shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import crc32

from changeflow.llm.corpus import assign_fold
from changeflow.llm.decontamination import find_contamination
from changeflow.llm.packing import chunk_documents
from changeflow.llm.positional_index import PositionalIndex
from changeflow.llm.tokens import tokenizer_path
from changeflow.llm.toxicity import ToxicityModel, fit_toxicity
from changeflow.session import scratch_folder

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048


def is_toxicity_test() -> Column:
    """Return whether a document is in the toxicity test split (one of three folds)."""
    return assign_fold(3) == 1


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the two folds outside the test split."""
    return fit_toxicity(docs, labels.filter(~is_toxicity_test()))


def measure_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Index a corpus in the shared scratch directory and search it for benchmark 13-grams."""
    index = PositionalIndex.build(docs, f"{scratch_folder(docs.sparkSession)}/postings")
    return find_contamination(index, benchmark, window=13, min_percent=5)


def chunk_corpus(docs: DataFrame) -> DataFrame:
    """Split a corpus into chunks that fit a sequence, with a token id checksum (``ids_crc32``)."""
    chunks = chunk_documents(
        docs, tokenizer_path(TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")
