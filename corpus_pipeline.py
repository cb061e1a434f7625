"""Corpus pipeline: toxicity filtering, near-duplicate and substring removal, decontamination, BPE.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns. Null and empty
texts pass through every stage and produce no tokens. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starload.llm.dedup.jaccard import JaccardJoin
from starload.llm.dedup.suffixes import remove_repeated_bytes
from starload.llm.leakage.decontamination import find_leaks
from starload.llm.reports import TOKENIZER_RANKS, train_toxicity_lexicon, read_table
from starload.llm.stages import finished_stages, run_stages
from starload.llm.tokens.byte_bpe import encode_texts
from starload.llm.tokens.outputs import IDS, decoded_bytes
from starload.llm.tokens.pretokens import tokenizer_file
from starload.storage.scratch import new_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon trained on the ``labels`` table."""
    scored = train_toxicity_lexicon(spark, sf_dir).score(
        _pack_passthrough_columns(docs)
    )
    return _restore_passthrough_columns(scored.filter("predicted = 0"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per group of exact duplicates, near duplicates or repeated rows."""
    return _restore_passthrough_columns(
        JaccardJoin()
        .groups(_pack_passthrough_columns(docs))
        .filter("is_representative"),
        docs,
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 200-byte substrings, dropping documents whose entire text is removed."""
    deduplicated = remove_repeated_bytes(_pack_passthrough_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_bytes"
    )
    updated_columns = {"text": expr("IF(n_removed = 0, text, kept_text)")}
    if "n_chars" in docs.columns:
        length = expr("IF(n_removed = 0, others.n_chars, length(kept_text))")
        updated_columns["others"] = col("others").withField("n_chars", length)
    return _restore_passthrough_columns(deduplicated.withColumns(updated_columns), docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that copy or paraphrase an item in the ``benchmark`` table."""
    flagged = find_leaks(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_passthrough_columns(flagged.filter("NOT contaminated"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each ``doc_id`` with its token ``ids``, ``n_tokens`` and a round-trip decoding check."""
    ranks = tokenizer_file(TOKENIZER_RANKS)
    return encode_texts(
        docs.select("doc_id", "text"), ranks, [IDS, decoded_bytes(ranks)]
    ).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded = binary(coalesce(text, '')) AS round_trip",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each result as Parquet.

    Checkpoints are written to ``work_dir``, or to shared scratch space by default. Rerunning with the same
    ``work_dir`` resumes an interrupted run after its last completed stage.
    """
    return run_stages(
        spark, STAGES, sf_dir, work_dir or new_scratch_folder(spark, "pipeline")
    )


def main() -> None:
    """Run or resume the pipeline, then show each stage's document count and output path."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "work_dir", help="shared storage for the results; give it again to resume a run"
    )
    arguments = parser.parse_args()
    spark = (
        SparkSession.builder.appName("starload corpus")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    run(spark, arguments.folder, arguments.work_dir)
    finished_stages(spark, arguments.work_dir).show(truncate=False)


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, packing the other columns into a struct so operators cannot overwrite them."""
    return docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS others")


def _restore_passthrough_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    columns = (
        col("text") if name.lower() == "text" else col("others")[name]
        for name in docs.columns
    )
    return packed_df.select(*columns).toDF(*docs.columns)


if __name__ == "__main__":
    main()
