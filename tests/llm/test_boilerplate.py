"""Tests for boilerplate removal based on the fraction of a site's pages that contain a line."""

from footfall.llm.boilerplate import strip_boilerplate
from tests.llm.corpus import documents
from tests.tables import collect_sorted


def run_boilerplate_removal(spark, rows, **options):
    pages_df = documents(spark, rows)
    result_df = strip_boilerplate(pages_df, **options)
    assert result_df.columns == [*pages_df.columns, "lines_removed"]
    return collect_sorted(result_df.select("doc_id", "text", "lines_removed"))


def test_line_frequency_is_computed_per_site(spark, either_plan):
    small_site = [(n, f"menu\nsmall {n}", "small") for n in range(3)]
    large_site = [
        (n, f"{'menu' if n < 15 else 'own'}\nlarge {n}", "large") for n in range(10, 21)
    ]
    even_site = [(n, f"{n % 2}\neven {n}", "even") for n in range(30, 36)]
    assert run_boilerplate_removal(
        spark, [*small_site, *large_site, *even_site], max_ratio=0.5
    ) == [
        *((n, f"small {n}", 1) for n in range(3)),
        *((n, f"menu\nlarge {n}", 0) for n in range(10, 15)),
        *((n, f"large {n}", 1) for n in range(15, 21)),
        *((n, text, 0) for n, text, _ in even_site),
    ]


def test_handles_edge_case_pages(spark):
    rows = [
        (None, "footer", None),
        *[(1, "a\n\n  footer\r\n \nfooter", None)] * 2,
        (2, None, None),
        (3, "", None),
        (4, "twice\ntwice\ntwice\n\n", None),
        (5, "footer", "lone site"),
    ]
    assert run_boilerplate_removal(spark, rows) == [
        (None, "", 1),
        *[(1, "a\n\n ", 2)] * 2,
        (2, None, 0),
        (3, "", 0),
        (4, "twice\ntwice\ntwice\n\n", 0),
        (5, "footer", 0),
    ]


def test_handles_very_long_pages(spark):
    boilerplate = "\n".join(map(str, range(50_000)))
    rows = [(n, f"{boilerplate}\npage {n}") for n in range(3)]
    assert run_boilerplate_removal(spark, rows) == [
        (n, f"page {n}", 50_000) for n in range(3)
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_boilerplate_removal(spark, []) == []
