"""From raw documents to training tokens: drop toxic texts and copies, mix the sources, and tokenize.

Run it as ``python corpus_pipeline.py DATA_DIR OUTPUT``, or with ``spark-submit``. Each stage reads the previous stage's
output; all but the last return unchanged rows of ``documents``. See the operators' docstrings for edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from clicksieve.llm import queries
from clicksieve.llm.exact_dedup import drop_exact_duplicates
from clicksieve.llm.mixing import mix_documents
from clicksieve.llm.simhash import drop_near_duplicates
from clicksieve.llm.toxicity import drop_toxic
from clicksieve.session import build_session
from clicksieve.sources.scratch import materialize_chain, scratch_scope
from clicksieve.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, queries.fit_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest ID. Null is treated as empty."""
    return drop_exact_duplicates(docs, keep_largest=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per SimHash near-duplicate cluster. Blank texts form a single cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source, including null, meets its target. Drop blank texts."""
    return mix_documents(docs, queries.DEFAULT_MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the SentencePiece token IDs and round-trip decoding result for each row. Null texts have no IDs."""
    return queries.tokenize(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    documents = spark.read.parquet(table_path(sf_dir, "documents"))
    return materialize_chain(
        documents,
        [lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES],
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet table for the tokens")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
