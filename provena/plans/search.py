"""Search over the directory: filters, counts, pages of 20 and the filter lists.

A search form has four optional filters -- text in name/city/state, an exact
state, a specialty text and "has equipment".  ``None``, ``''`` and ``'All'``
mean "no filter".  Filters on child rows are semi joins, so a facility with
many matching specialties is still one row and nothing fans out.

A page is a top-k: Spark keeps the best ``page * 20`` rows per task
(``TakeOrderedAndProject``) instead of sorting every match.  Only the 20 ids
of the page come back to the driver, and they are pushed into the scans of
the child tables and overrides as a filter, so counts and scores are computed
for those 20 facilities only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provena.operators.core import count_per_key
from provena.operators.ranking import rank_within
from provena.plans.overrides import effective, with_effective
from provena.plans.scorecard import facilities, with_counts, with_score
from provena.sources.tables import Tables

PAGE_SIZE = 20
NO_FILTER = (None, "", "All")
#: Rows before a page that a task may keep to find it; ranges of names that further pages are looked up in.
AT_HAND, RANGES = 10_000, 16


def _contains_ci(column: str, text: str) -> Column:
    """Case-insensitive literal substring test ('%' and '_' are plain characters)."""
    return F.lower(F.col(column)).contains(F.lit(text.lower()))


def text_predicate(q: str) -> Column:
    """Lower-cased q inside lower-cased name, city or state; a NULL column never matches."""
    hit = _contains_ci("name", q) | _contains_ci("address_city", q) | _contains_ci("address_state", q)
    return F.coalesce(hit, F.lit(False))


def specialty_matches(specialties: DataFrame, specialty: str) -> DataFrame:
    """Specialty rows whose lower-cased name contains the lower-cased filter text."""
    return specialties.filter(F.col("facility_id").isNotNull() & _contains_ci("specialty_name", specialty))


def matching(
    t: Tables,
    q: str | None = None,
    state: str | None = None,
    specialty: str | None = None,
    has_equipment: bool = False,
) -> DataFrame:
    """(facility_id, name) of directory facilities passing every given filter of the search form.

    Row filters run on the raw directory rows before duplicates are removed
    (loaded copies are identical, so a copy passes exactly when its original
    does), and only the two columns a page is ordered by are deduplicated.
    """
    df = t.facility_directory
    if q not in NO_FILTER:
        df = df.filter(text_predicate(q))
    if state not in NO_FILTER:
        df = df.filter(F.col("address_state") == F.lit(state))
    df = df.select("facility_id", "name").distinct()
    if specialty not in NO_FILTER:
        df = df.join(specialty_matches(t.facility_specialties, specialty).select("facility_id"),
                     "facility_id", "left_semi")
    if has_equipment:
        df = df.join(t.facility_equipment.select("facility_id"), "facility_id", "left_semi")
    return df


def _at_or_after(name: str | None, facility_id: str) -> Column:
    """Whether a row is the given one or comes after it, by name (NULL first) and id."""
    if name is None:
        return F.col("name").isNotNull() | (F.col("facility_id") >= F.lit(facility_id))
    same = (F.col("name") == F.lit(name)) & (F.col("facility_id") >= F.lit(facility_id))
    return F.coalesce((F.col("name") > F.lit(name)) | same, F.lit(False))


def rows_near(df: DataFrame, offset: int, at_hand: int) -> tuple[DataFrame, int]:
    """The rows from a little before ``offset`` on, and how many of them come before it (``at_hand`` at most).

    Rows are counted by range of names; the range that holds the offset is counted again in smaller ranges until few
    rows are left before it.  The ranges start at the rows with the smallest hashes, so they are about even.
    """
    part, near = df, df
    while offset > at_hand:
        some = part.orderBy(F.xxhash64("facility_id"), "facility_id").limit(16 * RANGES).collect()
        starts = sorted(((r.name, r.facility_id) for r in some), key=lambda r: (r[0] is not None, r[0] or "", r[1]))
        starts = starts[16::16] or starts[-1:]
        if not starts:
            break
        before = part.agg(*[
            (F.count(F.lit(1)) - F.count_if(_at_or_after(*start))).alias(str(i)) for i, start in enumerate(starts)]).first()
        passed = [start for start, n in zip(starts, before) if n <= offset]
        if len(passed) == len(starts) and before[-1] == 0:
            break  # only the last row is left, so the offset lies behind the end
        if passed:
            offset -= before[len(passed) - 1]
            near = df.filter(_at_or_after(*passed[-1]))
            part = part.filter(_at_or_after(*passed[-1]))
        if len(passed) < len(starts):
            part = part.filter(~_at_or_after(*starts[len(passed)]))
    return near, offset


def page_of(df: DataFrame, page: int, size: int = PAGE_SIZE, at_hand: int = AT_HAND) -> DataFrame:
    """Rows ``(page-1)*size+1 .. page*size`` by name then facility_id, with row_pos.

    A page is a top-k, for which every task keeps the rows before it.  Those are ``at_hand`` at most: a page further on
    is looked up by counting first.
    """
    if page < 1:
        raise ValueError("page numbers start at 1")
    offset = (page - 1) * size
    order = [F.col("name").asc_nulls_first(), F.col("facility_id").asc()]
    near, inside = rows_near(df, offset, at_hand)
    top = near.orderBy(*order).offset(inside).limit(size)
    return top.withColumn("row_pos", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("int"))


def search_page_of(
    t: Tables,
    q: str | None = "clinic",
    state: str | None = None,
    specialty: str | None = None,
    has_equipment: bool = False,
    page: int = 1,
) -> DataFrame:
    """One page of matches with counts and effective score; only the page's rows are scored.

    The page itself (at most ``PAGE_SIZE`` ids, a top-k) is computed first; its
    ids then become a literal ``IN`` filter that Parquet pushes down into the
    directory, child and override scans, so nothing beyond the facilities on
    the page is read into an aggregate.
    """
    spark = t.spark
    keys = [(r.facility_id, r.row_pos) for r in
            page_of(matching(t, q, state, specialty, has_equipment), page).select("facility_id", "row_pos").collect()]
    ids = [k for k, _ in keys]
    on_page = F.col("facility_id").isin(ids)
    positions = spark.createDataFrame(keys, "facility_id string, row_pos int")
    rows = facilities(t.facility_directory.filter(on_page)).join(F.broadcast(positions), "facility_id", "inner")
    scored_rows = with_score(with_counts(rows, t.facility_equipment.filter(on_page), t.facility_specialties.filter(on_page)))
    return with_effective(scored_rows, t.trust_score_overrides.filter(on_page)).select(
        "row_pos", "facility_id", "name", "address_city", "address_state", "capacity_beds",
        "number_doctors", "equipment_count", "specialty_count", "effective_score", "effective_band",
    )


def total_of(df: DataFrame, page: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    """One row: total matches, page count (at least 1) and next/previous flags for ``page``."""
    return df.agg(F.count(F.lit(1)).alias("total")).selectExpr(
        "total",
        f"CAST(greatest(1, ceil(total / {size}.0D)) AS BIGINT) AS pages",
    ).selectExpr("total", "pages", f"{page} < pages AS has_next", f"{page} > 1 AS has_previous")


# ---- queries -------------------------------------------------------------------------------


def search_text(spark: SparkSession, folder: str, q: str = "clinic") -> DataFrame:
    """Facilities whose name, city or state contains q, ignoring case."""
    df = Tables(spark, folder).facility_directory
    if q not in (None, ""):
        df = df.filter(text_predicate(q))  # before dedup: copies are identical, so they pass together
    return facilities(df.select("facility_id", "name", "address_city", "address_state"))


def most_common_state(fac: DataFrame) -> DataFrame:
    """One row: the most frequent non-NULL address_state, ties to the smallest value."""
    return (
        fac.filter(F.col("address_state").isNotNull())
        .groupBy("address_state").count()
        .orderBy(F.col("count").desc(), F.col("address_state").asc())
        .limit(1)
        .select(F.col("address_state").alias("_state"))
    )


#: Asks ``search_state`` for the state with the most facilities.
MOST_COMMON = object()


def search_state(spark: SparkSession, folder: str, state: str | None | object = MOST_COMMON) -> DataFrame:
    """Facilities in one state matched exactly; None, '' and 'All' stand for every facility."""
    raw = Tables(spark, folder).facility_directory.select("facility_id", "name", "address_state")
    if state is MOST_COMMON:
        chosen = F.broadcast(most_common_state(facilities(raw)))  # a single row
        raw = raw.join(chosen, F.col("address_state") == F.col("_state"), "inner").drop("_state")
    elif state not in NO_FILTER:
        raw = raw.filter(F.col("address_state") == F.lit(state))  # pushed down to the Parquet scan
    return facilities(raw)


def search_specialty(spark: SparkSession, folder: str, specialty: str | None = "cardiology") -> DataFrame:
    """Facilities listing a specialty that contains the filter text, with the matching row count."""
    t = Tables(spark, folder)
    fac = facilities(t.facility_directory).select("facility_id")
    if specialty in NO_FILTER:
        return fac.withColumn("matching_rows", F.lit(0).cast("long"))
    hits = count_per_key(specialty_matches(t.facility_specialties, specialty), "facility_id", "matching_rows")
    return fac.join(hits, "facility_id", "inner")


def search_has_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities with at least one equipment row, and how many."""
    t = Tables(spark, folder)
    fac = facilities(t.facility_directory).select("facility_id")
    return fac.join(count_per_key(t.facility_equipment, "facility_id", "equipment_count"), "facility_id", "inner")


def search_page(spark: SparkSession, folder: str, q: str | None = "clinic", state: str | None = None,
                specialty: str | None = None, has_equipment: bool = False, page: int = 1) -> DataFrame:
    """One 20-row page of the search form's matches, ordered by name, with effective score."""
    return search_page_of(Tables(spark, folder), q, state, specialty, has_equipment, page)


def search_total(spark: SparkSession, folder: str, q: str | None = "clinic", state: str | None = None,
                 specialty: str | None = None, has_equipment: bool = False, page: int = 1) -> DataFrame:
    """Matches of the search form, page count and next/previous flags."""
    return total_of(matching(Tables(spark, folder), q, state, specialty, has_equipment), page)


def search_score_range(spark: SparkSession, folder: str, lo: float = 5.0, hi: float = 7.9,
                       band: str | None = None) -> DataFrame:
    """Facilities whose effective score lies in [lo, hi], optionally in one band."""
    eff = effective(Tables(spark, folder)).filter(
        (F.col("effective_score") >= F.lit(lo)) & (F.col("effective_score") <= F.lit(hi))
    )
    if band is not None:
        eff = eff.filter(F.col("effective_band") == F.lit(band))
    return eff.select("facility_id", "effective_score", "effective_band", "score_source")


def tokens_of(q: str | None) -> list[str]:
    """Non-empty pieces of lower-cased q split on white space."""
    return [tok for tok in (q or "").lower().split() if tok]


def search_tokens(spark: SparkSession, folder: str, q: str = "cardiology hospital") -> DataFrame:
    """Facilities where every word of q appears in name, place or specialty names.

    Words never contain spaces, so a word occurs in the space-joined text of a
    facility exactly when it occurs in one of its parts; each facility's
    specialty rows are reduced to one flag per word with a partial aggregate
    instead of concatenating an unbounded list.
    """
    t = Tables(spark, folder)
    fac = facilities(t.facility_directory).select("facility_id", "name", "address_city", "address_state")
    toks = tokens_of(q)
    if not toks:
        return fac.select("facility_id", "name", F.lit(0).alias("matched_tokens"))
    flags = (
        t.facility_specialties.filter(F.col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(*[F.max(_contains_ci("specialty_name", tok).cast("int")).alias(f"_t{i}") for i, tok in enumerate(toks)])
    )
    joined = fac.join(flags, "facility_id", "left")
    cond = F.lit(True)
    for i, tok in enumerate(toks):
        in_record = F.coalesce(
            _contains_ci("name", tok) | _contains_ci("address_city", tok) | _contains_ci("address_state", tok),
            F.lit(False),
        )
        cond = cond & (in_record | F.coalesce(F.col(f"_t{i}") == 1, F.lit(False)))
    return joined.filter(cond).select("facility_id", "name", F.lit(len(toks)).alias("matched_tokens"))


def state_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct states for the state filter (no NULL or ''), numbered in ascending binary order."""
    states = (
        Tables(spark, folder).facility_directory.select("address_state")
        .filter(F.col("address_state").isNotNull() & (F.col("address_state") != ""))
        .distinct()
    )
    return rank_within(states, [], [F.col("address_state").asc()], "state_pos").select("state_pos", "address_state")


def page_count(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities and 20-row pages per state, plus a NULL-state row for the whole directory."""
    fac = facilities(Tables(spark, folder).facility_directory)
    per = fac.rollup("address_state").agg(F.count(F.lit(1)).alias("total"), F.grouping("address_state").alias("_g"))
    per = per.filter((F.col("_g") == 1) | F.col("address_state").isNotNull())
    return per.selectExpr(
        "address_state", "total",
        f"CAST(greatest(1, ceil(total / {PAGE_SIZE}.0D)) AS BIGINT) AS pages",
    ).selectExpr("address_state", "total", "pages", f"total - {PAGE_SIZE} * (pages - 1) AS last_page_rows")


def facility_card(spark: SparkSession, folder: str) -> DataFrame:
    """Display text of the search card for every facility, N/A for missing numbers."""
    return effective(Tables(spark, folder)).selectExpr(
        "facility_id", "name",
        "concat(coalesce(address_city, ''), ', ', coalesce(address_state, '')) AS location",
        "concat(coalesce(CAST(capacity_beds AS STRING), 'N/A'), ' beds') AS beds_text",
        "concat(coalesce(CAST(number_doctors AS STRING), 'N/A'), ' doctors') AS doctors_text",
        "concat(format_string('%.1f', effective_score), '/10',"
        " CASE WHEN score_source = 'override' THEN ' (Override)' ELSE '' END) AS score_text",
        "effective_band",
    )
