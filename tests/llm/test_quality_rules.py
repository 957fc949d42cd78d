import re
from collections import Counter

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import assert_matches_sql, frame
from tillhouse.llm.jobs import apply_quality_rules
from tillhouse.llm.line_frequency import LineLimits, remove_frequent_lines
from tillhouse.llm.text_statistics import with_text_statistics

THREE_DOCUMENT_LIMITS = LineLimits(max_documents=3, max_share=1.0)


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_text_statistics_match_reference(spark):
    half_repeated = " ".join([*map(str, range(15)), *map(str, range(45))])
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        "0 1 2 " * 20,
    ]
    columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    actual = collect_by_doc_id(with_text_statistics(documents(spark, texts)), *columns)
    assert actual == list(map(plain_statistics, texts))
    assert [row[-1] for row in actual[-4:]] == [True, False, False, True]


def test_removes_frequent_lines_per_host(spark, any_size):
    bodies = [generate_text(seed, 40) for seed in range(1, 7)] + [LONG_TEXT]
    footers = ["Page 1 of 3", "PAGE 2 OF 3!", "page  7 of 9", *["Page 1 of 3"] * 4]
    hosts = [None, None, None, "quiet", "quiet", "quiet", None]
    texts = [
        f"{footer}\n{body}\n---\n{footer}" for body, footer in zip(bodies, footers)
    ]
    docs = frame(spark, list(zip(range(7), texts, hosts)), DOCUMENTS_SCHEMA)

    cleaned_df = remove_frequent_lines(docs, limits=THREE_DOCUMENT_LIMITS)

    assert collect_by_doc_id(cleaned_df, "text", "n_lines_removed", "depleted") == [
        (text, 0, False) if host else (f"{body}\n---", 2, False)
        for text, body, host in zip(texts, bodies, hosts)
    ]


def test_depleted_flag_depends_on_removed_content_not_length_alone(spark):
    banner = generate_text(9, 200, line_words=200)
    suffixes = [
        "",
        "\nshort",
        f"\n{generate_text(1, 30)}",
        f"\n{generate_text(2, 200)}",
    ]
    docs = documents(spark, [*(banner + suffix for suffix in suffixes), "short", None])
    actual = collect_by_doc_id(
        remove_frequent_lines(docs, limits=THREE_DOCUMENT_LIMITS), "depleted", "text"
    )
    assert [row[0] for row in actual] == [True, True, True, False, False, False]
    assert (actual[0][1], actual[-1][1]) == ("", None)


def test_duplicate_rows_count_once_and_small_hosts_use_share_threshold(spark):
    rows = [(1, "menu\nbody", "repeats")] * 20 + [
        (n, "menu", "small") for n in range(2, 6)
    ]
    removed_counts = collect_by_doc_id(
        remove_frequent_lines(frame(spark, rows, DOCUMENTS_SCHEMA)), "n_lines_removed"
    )
    assert removed_counts == [0] * 20 + [1] * 4


def test_quality_rules_job_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        apply_quality_rules(spark, corpus_dir), apply_quality_rules, corpus_dir
    )
