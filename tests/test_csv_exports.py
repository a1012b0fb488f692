"""CSV exports read back to the same rows as the Parquet export, with null tokens applied."""

from __future__ import annotations


from tests.duck import rows_of
from towerlens.sources.csv_exports import read_csv_export
from towerlens.sources.tables import ORDER_COL
from towerlens.functions.text import nullify_tokens


def test_lease_export_round_trip_with_null_tokens(spark, odd_dir, tmp_path):
    parquet = spark.read.parquet(f"{odd_dir}/tenant_leases.parquet")
    out = str(tmp_path / "leases_csv")
    parquet.coalesce(1).write.options(header="true", quote='"', escape='"').csv(out)
    got = read_csv_export(spark, out, parquet.schema)
    assert rows_of(got.drop(ORDER_COL).collect()) == rows_of(nullify_tokens(parquet).collect())


def test_storage_order_follows_the_file(spark, tmp_path):
    lines = ["site_no,is_active"] + [f"S{i:04d},Yes" for i in range(500)]
    path = tmp_path / "ordered.csv"
    path.write_text("\n".join(lines) + "\n")
    schema = spark.createDataFrame([], "site_no string, is_active string").schema
    df = read_csv_export(spark, str(path), schema)
    assert [r.site_no for r in df.orderBy(ORDER_COL).collect()] == [f"S{i:04d}" for i in range(500)]


def test_latin1_text_and_tokens(spark, tmp_path):
    # Made-up carrier-demand lines in a Latin-1 code page.
    text = "site_no,market,att_overall_need,att_tlup\nS1,Montréal,High Need,0.5\nS2,N/A,\"Need, high\",NA\nS3,,NULL,\n"
    path = tmp_path / "demand.csv"
    path.write_bytes(text.encode("latin-1"))
    schema = spark.createDataFrame([], "site_no string, market string, att_overall_need string, att_tlup double").schema
    rows = {r.site_no: r for r in read_csv_export(spark, str(path), schema, encoding="ISO-8859-1").collect()}
    assert rows["S1"].market == "Montréal" and rows["S1"].att_tlup == 0.5
    assert rows["S2"].market is None and rows["S2"].att_overall_need == "Need, high" and rows["S2"].att_tlup is None
    assert rows["S3"].market is None and rows["S3"].att_overall_need is None
