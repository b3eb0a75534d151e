"""Test text metrics against a Python reference, line removal on injected boilerplate, and both against SQL."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col

from tests.llm.corpus import (
    assert_matches_sql,
    collect_and_check_columns,
    documents,
    edge_case_rows,
    prose,
    words,
)
from tests.support import assert_same_rows, get_executed_plan, sample_dir
from vigilist.llm import expected_sql, queries
from vigilist.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    add_text_metrics,
)


def reference_metrics(text: str | None) -> tuple:
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 2 * len(repeated) > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "𠀁# ", "c\n", "\n", " \n", "<d>\r\n"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(100)
    ] + ["a b", "a a a", "a a a a"]
    texts += [
        f"{prose(rng, prefix_length)} {'x ' * 30}" for prefix_length in (19, 29, 30)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result = collect_and_check_columns(add_text_metrics(documents(spark, rows)))
    assert_same_rows(
        [(row.doc_id, *row[-6:]) for row in result],
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows],
    )


def test_removes_lines_above_host_thresholds_and_rejects_mostly_boilerplate_documents(
    spark,
):
    rng, rows, expected = random.Random(2), [], []

    def add_case(doc_id, host, lines, removed=(), kept=True):
        rows.append((doc_id, "\n".join(lines), None, host))
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        expected.append((doc_id, cleaned_text, len(removed), kept))

    boilerplate = prose(rng, 70)
    for i in range(4):
        add_case(
            i,
            "shop",
            [f"Page {i * 7}, HOME!", prose(rng, 60), "", "---", "page 1 home"],
            removed=(0, 4),
        )
        add_case(
            10 + i,
            None,
            [boilerplate, prose(rng, 10 if i else 200)],
            removed=(0,),
            kept=i == 0,
        )
        add_case(20, "one document four times", ["page 1 home", boilerplate])
    for i in range(3):
        add_case(30 + i, "too few documents", ["page 1 home", prose(rng, 60)])
    for i in range(25):
        add_case(40 + i, "too small a share", ["page 1 home" * (i < 5), prose(rng, 60)])

    docs = documents(spark, rows + [(*row, None, "odd") for row in edge_case_rows()])
    expected += [
        (doc_id, text, 0, len(words(text)) >= 50) for doc_id, text in edge_case_rows()
    ]
    result = collect_and_check_columns(
        apply_quality_rules(docs, col("source"), QualityThresholds(max_line_share=0.2))
    )
    assert_same_rows(
        [(row.doc_id, row.text, row.n_removed_lines, row.kept) for row in result],
        expected,
    )


def test_line_removal_matches_document_frequency_reference(spark):
    rng = random.Random(3)
    line_pool = [prose(rng, rng.randint(1, 9)) for _ in range(40)] + ["", "--"]

    def sample_line() -> str:
        base_line = rng.choices(
            line_pool, [1 / rank for rank in range(1, len(line_pool) + 1)]
        )[0]
        return rng.choice(
            [str.lower, str.upper, "{}!".format, f"{{}} {rng.randrange(999)}".format]
        )(base_line)

    def normalize(line: str) -> str:
        return re.sub("[0-9]+", "0", "".join(filter(str.isalnum, line.lower())))

    pages = [
        (
            doc_id,
            [sample_line() for _ in range(rng.randint(1, 8))],
            rng.choice([*"aaab", None]),
        )
        for doc_id in range(150)
    ]
    docs_per_host = Counter(
        host for _, lines, host in pages if any(map(normalize, lines))
    )
    doc_freq = Counter(
        (host, line_key)
        for _, lines, host in pages
        for line_key in set(map(normalize, lines)) - {""}
    )
    expected = []
    for doc_id, lines, host in pages:
        removed = [
            line
            for line in lines
            if doc_freq[host, normalize(line)] > max(3, 0.1 * docs_per_host[host])
        ]
        cleaned_text = "\n".join(line for line in lines if line not in removed)
        expected.append(
            (
                doc_id,
                cleaned_text,
                len(removed),
                2 * len("".join(removed)) > len("\n".join(lines)),
            )
        )
    docs = documents(
        spark, [(doc_id, "\n".join(lines), None, host) for doc_id, lines, host in pages]
    )
    result = apply_quality_rules(
        docs, col("source"), QualityThresholds(max_line_share=0.1)
    )
    assert_same_rows(
        result.select("doc_id", "text", "n_removed_lines", "depleted"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_and_check_columns(
        apply_quality_rules(documents(spark, []), col("source"))
    )


def test_query_matches_reference_sql_without_python_udfs_or_text_shuffle(
    spark, configured
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = queries.quality_rule_verdicts(spark, sample_dir("sf0.01"))
    assert_matches_sql(result, expected_sql.QUALITY_RULE_VERDICTS, sample_dir("sf0.01"))
    plan_above_exchange, _, _ = get_executed_plan(result).partition("Exchange")
    assert "text#" not in plan_above_exchange and not re.search(
        "Python|Arrow|Pandas", get_executed_plan(result)
    )
