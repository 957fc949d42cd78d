"""Remove boilerplate lines, such as menus and footers, that repeat across a host's documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import RECORD, let, pack_record, unpack_record
from tillhouse.operators.skew import skew_join
from tillhouse.runtime.scratch import materialize


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for detecting boilerplate lines and flagging documents as ``depleted``.

    Attributes:
        max_documents: a line found in more than this many of a host's documents is removed from
            all of them.
        max_share, min_documents: a line is also removed if it appears in more than ``max_share``
            of a host's documents and in at least ``min_documents``. This catches boilerplate on
            small hosts.
        min_chars_left, min_share_left: the minimum number and fraction of characters a document
            must retain after line removal to avoid being flagged as ``depleted``.
    """

    max_documents: int = 10
    max_share: float = 0.1
    min_documents: int = 4
    min_chars_left: int = 100
    min_share_left: float = 0.25


def remove_frequent_lines(
    docs: DataFrame, host: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Remove each host's frequent lines from ``text``; add ``n_lines_removed`` and ``depleted``.

    Lines are compared by a 64-bit hash of their alphanumeric characters, lowercased and with every
    digit normalised to 0. Lines with no alphanumeric characters are never removed. A line counts
    once per document, and rows with the same id, host and text count as one document. Null hosts
    and ids are treated as ordinary values. Null text stays null, and a document with no lines
    removed is never flagged as ``depleted``.
    """
    return strip_lines(docs, find_frequent_lines(docs, host, limits), host, limits)


def find_frequent_lines(
    docs: DataFrame, host: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Return ``line_numbers`` and ``chars_removed`` for each ``document`` with frequent lines.

    Only hashes are shuffled. Two-stage aggregation and salted joins prevent skew from large hosts
    and very common lines.
    """
    exploded_lines = docs.select(
        _document_key(host).alias("document"),
        F.xxhash64(host).alias("host"),
        F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias(
            "line_number", "line"
        ),
    )
    lines = materialize(
        exploded_lines.withColumns(
            {"chars": F.length("line"), "line": _line_hash(F.col("line"))}
        )
    )
    alnum_lines = lines.where(F.col("line").isNotNull())
    host_counts = _count_documents_by_key(
        lines.where("line_number = 0"), ["host"], "of_host"
    )
    candidates = _count_documents_by_key(
        alnum_lines, ["host", "line"], "with_line"
    ).where(F.col("with_line") >= min(limits.min_documents, limits.max_documents + 1))
    frequent_lines = skew_join(
        materialize(candidates), host_counts, ["host"], "inner"
    ).where(
        (F.col("with_line") > limits.max_documents)
        | (F.col("with_line") > limits.max_share * F.col("of_host"))
    )
    removals = skew_join(
        alnum_lines, materialize(frequent_lines), ["host", "line"], "left_semi"
    )
    removals_by_doc = removals.groupBy("document").agg(
        F.collect_set(F.struct("line_number", "chars")).alias("lines")
    )
    return removals_by_doc.select(
        "document",
        F.col("lines.line_number").alias("line_numbers"),
        F.expr(
            "aggregate(lines.chars, 0L, (total, chars) -> total + chars + 1) AS chars_removed"
        ),
    )


def strip_lines(
    docs: DataFrame,
    removals: DataFrame,
    host: str = "source",
    limits: LineLimits = LineLimits(),
) -> DataFrame:
    """Remove the lines identified by :func:`find_frequent_lines`.

    The text is shuffled only if the caller uses it.
    """
    packed = pack_record(docs, document=_document_key(host), chars=F.length("text"))
    text = F.col(RECORD)["text"]
    line_numbers = F.col("line_numbers")
    chars_left = F.col("chars") - F.col("chars_removed")
    min_chars = F.greatest(
        F.lit(limits.min_chars_left), limits.min_share_left * F.col("chars")
    )
    return unpack_record(
        packed.join(removals, "document", "left"),
        text=F.when(line_numbers.isNull(), text).otherwise(
            _remove_lines(text, line_numbers)
        ),
        n_lines_removed=F.coalesce(F.array_size(line_numbers), F.lit(0)).cast("long"),
        depleted=line_numbers.isNotNull() & (chars_left < min_chars),
    )


def _document_key(host: str) -> Column:
    return F.struct("doc_id", F.xxhash64(host, "text").alias("content"))


def _line_hash(line: Column) -> Column:
    letters_and_digits = F.regexp_replace(F.lower(line), r"[^\p{L}\p{Nd}]+", "")
    normalised = F.regexp_replace(letters_and_digits, r"\p{Nd}", "0")
    return F.when(line.rlike(r"[\p{L}\p{Nd}]"), F.xxhash64(normalised))


def _count_documents_by_key(lines: DataFrame, key: list[str], alias: str) -> DataFrame:
    return (
        lines.select(*key, "document")
        .distinct()
        .groupBy(*key)
        .agg(F.count("*").alias(alias))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(keep_indices, lambda index: F.get(lines, index)), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
