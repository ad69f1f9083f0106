"""Removal of boilerplate lines repeated across a site's pages, such as menus, footers and notices.

Lines are classified by their relative document frequency within each site. Footers are therefore
removed from small and large sites alike, while a sentence that many sites quote once is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.joins import skew_join
from footfall.runtime.shared import materialize

MAX_RATIO = 0.02
MIN_PAGES = 3

_PADDING = " \t\x0b\x0c\r"


def strip_boilerplate(
    pages: DataFrame,
    *,
    site_column: str = "source",
    text_column: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_column: str | None = "lines_removed",
) -> DataFrame:
    """Remove boilerplate lines and count them in ``count_column``, keeping all rows and columns.

    A line is boilerplate if it appears on more than ``max_ratio`` of its site's pages and on at
    least ``min_pages`` of them. Lines are split on line feeds and trimmed for comparison. Blank
    lines are kept, and retained lines are not modified. Use ``url_host`` to derive the site of a
    crawled page.

    Every row counts as a page, including duplicates and rows without text. Rows with a null site
    form one site. Null text stays null, and a page containing only boilerplate becomes empty. An
    existing ``count_column`` is overwritten. Empty input produces empty output.
    """
    # Wrap the site in a struct to make the join key null-safe.
    site = F.struct(F.col(site_column).alias("name")).alias("site")
    boilerplate = _find_boilerplate_by_site(
        pages.select(site, F.col(text_column).alias("text")), max_ratio, min_pages
    )
    text = F.col("page")[text_column]
    lines = F.split(text, "\n")
    content_lines = F.filter(
        lines,
        lambda line: ~_sorted_array_contains(_line_key(line), F.col("boilerplate")),
    )
    page = F.col("page").withField(text_column, F.array_join("kept", "\n"))
    if count_column:
        removed_count = F.zeroifnull(F.array_size(lines) - F.array_size("kept"))
        page = page.withField(count_column, removed_count)
    # Nest the input columns in a struct to avoid name collisions with the helper columns.
    nested_pages = pages.select(site, F.struct("*").alias("page"))
    return (
        skew_join(
            nested_pages,
            boilerplate,
            ["site"],
            load="pages",
            spread_by=_fields(pages),
            how="left",
        )
        .select(
            "page",
            F.when(F.isnull("boilerplate"), lines)
            .otherwise(content_lines)
            .alias("kept"),
        )
        .select(page.alias("page"))
        .select("page.*")
    )


def _find_boilerplate_by_site(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the page count and sorted boilerplate line hashes for each site with boilerplate.

    Regardless of site size, the array is shorter than the average lines per page / ``max_ratio``.
    """
    non_blank_lines = F.filter(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line: _trim_line(line) != "",
    )
    # Append a null sentinel to every page so the same aggregation also counts pages per site.
    line_keys = F.array_append(
        F.array_distinct(F.transform(non_blank_lines, _line_key)), None
    )
    line_counts = materialize(
        pages.select("site", F.explode(line_keys).alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("holders"))
        .where(F.col("holders") >= min_pages)
    )
    site_totals = line_counts.where(F.isnull("line")).select(
        "site", F.col("holders").alias("pages")
    )
    return materialize(
        skew_join(
            line_counts.where(F.isnotnull("line")),
            site_totals,
            ["site"],
            load="pages",
            spread_by="line",
        )
        .where(F.col("holders") / F.col("pages") > max_ratio)
        .groupBy("site", "pages")
        .agg(F.sort_array(F.collect_list("line")).alias("boilerplate"))
    )


def _fields(pages: DataFrame) -> Column:
    """Return a nested page's string and integer fields, so salting spreads even duplicate texts."""
    field_names = [
        name
        for name, data_type in pages.dtypes
        if data_type in ("string", "bigint", "int")
    ]
    return F.struct(*(F.col("page")[name] for name in field_names))


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_PADDING))


def _line_key(line: Column) -> Column:
    return F.xxhash64(_trim_line(line))


def _sorted_array_contains(key: Column, sorted_array: Column) -> Column:
    """Test membership by binary search, since a site with long pages can repeat many lines."""

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, next_index) <= key, next_index).otherwise(
            index
        )

    bits = F.sequence(F.ceil(F.log2(F.size(sorted_array))).cast("int"), F.lit(0))
    return F.get(sorted_array, F.aggregate(bits, F.lit(0), advance)) == key
