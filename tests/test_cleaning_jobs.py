"""Jobs that merge records and standardise names, and the choice among source records; small rows made for the test."""

import datetime as dt
import os

from provena.plans import intake, merging, names
from provena.sources.tables import SCHEMAS, read_table

T0 = dt.datetime(2026, 1, 1)


def rows_of(spark, table, rows):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def test_merging_moves_every_table_to_the_surviving_ids(spark, sf0001, scratch):
    out = os.path.join(scratch, "merged")
    merging.write_merge(spark, sf0001, out, "monday")
    merging.write_merge(spark, sf0001, out, "monday")  # a rerun changes nothing
    merged = read_table(spark, out, "facility_directory").join(
        spark.read.parquet(f"{out}/facility_directory.parquet").select("facility_id", "merged_ids"), "facility_id").collect()
    ids = [i for r in merged for i in (r.facility_id, *r.merged_ids)]
    records = {r.record_id for r in merging.all_records(merging.Tables(spark, sf0001)).select("record_id").collect()}
    assert len(ids) == len(set(ids)) and set(ids) == records
    gone = {i for r in merged for i in r.merged_ids}
    assert gone
    for name in merging.FOLLOWING:
        before, after = read_table(spark, sf0001, name), read_table(spark, out, name)
        assert before.count() == after.count()
        assert not gone & {r.facility_id for r in after.select("facility_id").distinct().collect()}


def test_a_contact_that_many_records_share_merges_them_all(spark):
    rows = [{"facility_id": f"f{i:04d}", "name": " Clinic" if i % 2 else "clinic", "email": "A@x" if i % 3 else " a@X ",
             "capacity_beds": 5 if i == 7 else None, "facility_type": "x", "loaded_at": T0} for i in range(900)]
    tables = type("T", (), {"facility_directory": rows_of(spark, "facility_directory", rows),
                            "facility_listings": rows_of(spark, "facility_listings", [])})
    records = merging.all_records(tables)
    (row,) = merging.merged_directory(records, merging.surviving_ids(records)).collect()
    assert (row.facility_id, row.capacity_beds, len(row.merged_ids)) == ("f0000", 5, 899)


def test_cleaning_cleaned_names_changes_nothing(spark, sf0001, scratch):
    out = os.path.join(scratch, "clean")
    names.write_standardized(spark, sf0001, out, "monday")
    again = names.standardize_names(spark, out)
    assert again.count() > 0 and again.filter("value <> standard").count() == 0
    for name in names.FIELDS:
        assert read_table(spark, out, name).count() == read_table(spark, sf0001, name).count()


def test_ties_between_source_records_go_by_the_tables_columns(spark):
    base = {"unique_id": "u", "ingested_at": T0, "name": "n", "description": "d"}
    table = rows_of(spark, "facility_intake", [
        {**base, "address_stateOrRegion": "Y", "address_country": "B"},
        {**base, "address_stateOrRegion": "Z", "address_country": "A"}, {**base, "address_country": "C"}])
    assert [r.address_stateOrRegion for r in intake.newest_records(table).collect()] == ["Z"]
