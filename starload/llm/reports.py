"""Reports that run each operator on a folder of Parquet tables and return one row of metrics per document.

The folder contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic) and ``benchmark``
(item_id, text). Large outputs are reported as digests so that two runs can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession

from starload.llm.dedup.jaccard import JaccardJoin
from starload.llm.dedup.substrings import remove_repeated_windows
from starload.llm.dedup.suffixes import remove_repeated_bytes
from starload.llm.frames import checkpoint
from starload.llm.labels import is_held_out, clean_labels
from starload.llm.leakage.decontamination import find_leaks
from starload.llm.quality.discriminant import fit_discriminant
from starload.llm.quality.rules import apply_rules, fit_rules
from starload.llm.quality.statistics import with_statistics
from starload.llm.safety.lexicon import Lexicon
from starload.llm.safety.training import fit_lexicon
from starload.llm.tokens.byte_bpe import encode_texts
from starload.llm.tokens.counts import count_tokens
from starload.llm.tokens.files import read_token_files, write_token_files
from starload.llm.tokens.outputs import PACKED_IDS, decoded_bytes
from starload.llm.tokens.pretokens import tokenizer_file
from starload.storage.scratch import new_scratch_folder

TOKENIZER_DEFINITION = "byte_bpe_50k.json"
TOKENIZER_RANKS = "byte_bpe_50k.tiktoken"
END_ID = 2
CONTEXT_TOKENS = 512
# (number of folds, index of the fold held out from training)
QUALITY_FOLD = 3, 1
TOXICITY_FOLD = 5, 0


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _training_labels(
    spark: SparkSession, folder: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    return clean_labels(
        read_table(spark, folder, "labels").filter(~is_held_out(*fold)), label_col
    )


def _load_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return checkpoint(with_statistics(_texts(spark, folder)).drop("text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that each document is high quality using quadratic discriminant analysis."""
    stats_df = _load_statistics(spark, folder)
    model = fit_discriminant(
        stats_df, _training_labels(spark, folder, "quality", QUALITY_FOLD)
    )
    scored_df = model.score(stats_df)
    return scored_df.select(
        "doc_id", is_held_out(*QUALITY_FOLD).alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's statistics and whether it passes the fixed and learned quality rules."""
    stats_df = _load_statistics(spark, folder)
    forest = fit_rules(
        stats_df, _training_labels(spark, folder, "quality", QUALITY_FOLD)
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_rules(stats_df, forest).select(
        "doc_id",
        *(f"statistics.{name}" for name in count_fields),
        "base_failed",
        "kept",
        "rule_score",
    )


def train_toxicity_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Train a toxicity lexicon on the folder's labelled documents."""
    return fit_lexicon(
        _texts(spark, folder), _training_labels(spark, folder, "toxic", TOXICITY_FOLD)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a weighted lexicon."""
    scored_df = train_toxicity_lexicon(spark, folder).score(_texts(spark, folder))
    return scored_df.select(
        "doc_id", is_held_out(*TOXICITY_FOLD).alias("held_out"), "score", "predicted"
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once in the corpus."""
    return remove_repeated_bytes(_texts(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-word windows that occur in an earlier document."""
    return remove_repeated_windows(_texts(spark, folder)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates into connected components, using a 0.8 Jaccard threshold on five-word shingles."""
    return (
        JaccardJoin()
        .groups(_texts(spark, folder))
        .select("doc_id", "n_shingles", "component_id")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's contamination flag, number of leaked benchmark items and strongest match."""
    return find_leaks(
        _texts(spark, folder), read_table(spark, folder, "benchmark")
    ).selectExpr(
        "doc_id",
        "contaminated",
        "size(leaks) AS n_items",
        "get(leaks, 0).item_id AS item_id",
        "coalesce(get(leaks, 0).in_order, 0) AS lcs_share",
        "coalesce(get(leaks, 0).answer, 0) AS answer_share",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(
        _texts(spark, folder), tokenizer_file(TOKENIZER_DEFINITION)
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0L) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report digests of each document's token ids and decoded bytes."""
    rank_file = tokenizer_file(TOKENIZER_RANKS)
    return encode_texts(
        _texts(spark, folder), rank_file, [PACKED_IDS, decoded_bytes(rank_file)]
    ).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files in a scratch folder, then read them back and summarize each document."""
    token_dir = new_scratch_folder(spark, "tokens")
    write_token_files(
        _texts(spark, folder), token_dir, tokenizer_file(TOKENIZER_DEFINITION), END_ID
    )
    return read_token_files(spark, token_dir, outputs=[PACKED_IDS]).selectExpr(
        "doc_id",
        "start",
        "length(packed_ids) DIV 4 AS n_tokens",
        "crc32(packed_ids) AS ids_crc32",
    )
