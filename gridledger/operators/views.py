"""The generator and facility views and the dashboard's filter, sort and paging operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.measures import safe_percent
from gridledger.functions.text import contains_ci, normalize_search
from gridledger.schemas import FACILITY_VIEW_COLUMNS, GENERATOR_VIEW_COLUMNS

VIEWS = ("generator", "facility")
VIEW_COLUMNS = {"generator": GENERATOR_VIEW_COLUMNS, "facility": FACILITY_VIEW_COLUMNS}
# Columns free-text search looks at, per view.
SEARCH_COLUMNS = {
    "generator": ("facility_name", "facility_id", "generator_id", "generator_code"),
    "facility": ("facility_name", "facility_id"),
}
# Ascending tie-breakers after the user's sort column, then the rest of the
# view's key so that every order is total and pages never overlap.
TIE_BREAKERS = {"generator": ("facility_name", "generator_id"), "facility": ("facility_name",)}
VIEW_KEY = {"generator": ("period_date", "generator_id"), "facility": ("period_date", "facility_id")}
SORT_ORDERS = ("asc", "desc")
MAX_PAGE_SIZE = 100
DEFAULT_PAGE_SIZE = 20

# Every column of either view, in the order a mixed result returns them.
RESULT_COLUMNS = (
    ("period_date", "date"),
    ("generator_id", "string"),
    ("generator_code", "string"),
    ("facility_id", "string"),
    ("facility_name", "string"),
    ("capacity_mw", "double"),
    ("outage_mw", "double"),
    ("percent_outage", "double"),
    ("total_capacity_mw", "double"),
    ("total_outage_mw", "double"),
)


class InvalidParameterError(ValueError):
    """A query parameter is outside its allowed values."""


class InvalidSortError(ValueError):
    """The sort column is not a column of the chosen view."""


def generator_view(facilities: DataFrame, generators: DataFrame, outages: DataFrame) -> DataFrame:
    """Each reading with its generator and facility; readings without both are dropped.

    Both joins are many-to-one on small dimensions. No broadcast hint is
    given: the planner broadcasts a dimension only when its measured size is
    under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    joined = outages.join(generators, "generator_id", "inner").join(
        facilities, "facility_id", "inner"
    )
    return joined.select(*GENERATOR_VIEW_COLUMNS)


def facility_view(gen_view: DataFrame) -> DataFrame:
    """Per day and facility: summed capacity and outage, and the percent of the sums.

    A partial aggregate runs before the shuffle, so a facility holding a large
    share of the rows sends one row per day and task.
    """
    sums = gen_view.groupBy("period_date", "facility_id", "facility_name").agg(
        F.sum("capacity_mw").alias("total_capacity_mw"),
        F.sum("outage_mw").alias("total_outage_mw"),
    )
    return sums.select(
        *FACILITY_VIEW_COLUMNS[:5],
        safe_percent("total_outage_mw", "total_capacity_mw").alias("percent_outage"),
    )


def to_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    try:
        day = dt.date.fromisoformat(value)
    except ValueError:
        day = None
    if day is None or day.isoformat() != value:
        raise InvalidParameterError(f"date must be a day as YYYY-MM-DD, got {value!r}")
    return day


def filter_date(view: DataFrame, day: str | dt.date | Column | None) -> DataFrame:
    """Rows of one day; no filter for None. There is no range filter."""
    if day is None:
        return view
    value = day if isinstance(day, Column) else F.lit(to_date(day))
    return view.where(F.col("period_date") == value)


def search(view: DataFrame, view_name: str, term: str | None) -> DataFrame:
    """Case-insensitive literal substring over the view's searchable columns; blank means none."""
    term = normalize_search(term)
    if term is None:
        return view
    cond = None
    for c in SEARCH_COLUMNS[view_name]:
        part = contains_ci(c, term)
        cond = part if cond is None else cond | part
    return view.where(cond)


def check_view(view_name: str | None) -> str:
    view_name = "generator" if view_name is None else view_name
    if view_name not in VIEWS:
        raise InvalidParameterError(f"view must be one of {VIEWS}, got {view_name!r}")
    return view_name


def check_paging(page: int | None, page_size: int | None) -> tuple[int, int]:
    page = 1 if page is None else page
    page_size = DEFAULT_PAGE_SIZE if page_size is None else page_size
    if page < 1:
        raise InvalidParameterError(f"page must be at least 1, got {page}")
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise InvalidParameterError(f"page_size must be 1..{MAX_PAGE_SIZE}, got {page_size}")
    return page, page_size


def sort_columns(view_name: str, sort_by: str | None, sort_order: str | None) -> list[Column]:
    """Total order for a view: the user's column, tie-breakers, then the rest of the key."""
    sort_by = "period_date" if sort_by is None else sort_by
    sort_order = "asc" if sort_order is None else sort_order
    if sort_order not in SORT_ORDERS:
        raise InvalidParameterError(f"sort_order must be 'asc' or 'desc', got {sort_order!r}")
    if sort_by not in VIEW_COLUMNS[view_name]:
        raise InvalidSortError(f"cannot sort the {view_name} view by {sort_by!r}")
    primary = F.col(sort_by).asc() if sort_order == "asc" else F.col(sort_by).desc()
    rest = [c for c in TIE_BREAKERS[view_name] + VIEW_KEY[view_name] if c != sort_by]
    seen: list[str] = []
    for c in rest:
        if c not in seen:
            seen.append(c)
    return [primary] + [F.col(c).asc() for c in seen]


def as_result(view: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Widen either view to the common result columns; columns it lacks are null."""
    cols = [F.col(c) for c in extra]
    for name, dtype in RESULT_COLUMNS:
        cols.append(F.col(name) if name in view.columns else F.lit(None).cast(dtype).alias(name))
    return view.select(*cols)


# The deepest row that a top-k plan can address.
MAX_TOP_ROWS = 2**31 - 1


def page_rows(view: DataFrame, order: list[Column], page: int, page_size: int) -> DataFrame:
    """Rows ((page-1)*size, page*size] of the ordered view, numbered 1-based in the whole order.

    Planned as a top-k (each task keeps offset + size rows), never a full sort.
    The page itself is at most 100 rows, so numbering it needs no shuffle of
    the view.
    """
    offset = (page - 1) * page_size
    if offset + page_size > MAX_TOP_ROWS:
        numbered = view.withColumn("row_no", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
        return numbered.where(F.col("row_no").between(offset + 1, offset + page_size))
    top = view.orderBy(*order).offset(offset).limit(page_size) if offset else view.orderBy(*order).limit(page_size)
    numbered = top.withColumn("row_no", F.row_number().over(Window.orderBy(*order)) + F.lit(offset))
    return numbered.withColumn("row_no", F.col("row_no").cast("bigint"))


def page_totals(filtered: DataFrame, view_name: str, page: int, page_size: int) -> DataFrame:
    """One row: the parameters echoed, rows after the filters and the page count (at least 1)."""
    return filtered.agg(F.count("*").alias("total_items")).select(
        F.lit(view_name).alias("view"),
        F.lit(page).cast("bigint").alias("page"),
        F.lit(page_size).cast("bigint").alias("page_size"),
        F.col("total_items").cast("bigint").alias("total_items"),
        F.greatest(F.lit(1), F.ceil(F.col("total_items") / F.lit(page_size)))
        .cast("bigint")
        .alias("total_pages"),
    )
