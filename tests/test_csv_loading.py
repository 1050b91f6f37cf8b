"""Tests for loading CSV exports. The malformed lines and values are synthetic test data."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from quayside.plans import loading
from quayside.session import session_settings
from quayside.sources.csv_exports import read_export
from quayside.sources.database import open_database
from quayside.sources.outputs import Output
from quayside.sources.tables import Tables
from tests.building import values
from tests.comparing import assert_same_table


def parse(spark, source_dir, schema_ddl, files):
    for name, text in files.items():
        (source_dir / name).write_bytes(text.encode())
    return read_export(spark, [str(source_dir)], StructType.fromDDL(schema_ddl))


def test_maps_columns_by_header_name_per_file(spark, tmp_path):
    files = {
        "a b+ü%.csv": "id,n\r\nx,1\r\n",
        "b.csv": '"n",note,id\n2,?,y',
        "c.csv": "ID,n\nz,3\n",
        "d.csv": "id,n\n",
    }
    export = parse(spark, tmp_path, "id string, n int", files)
    expected = [("a b+ü%.csv", "x", 1), ("b.csv", "y", 2), ("c.csv", None, 3)]
    assert values(export.rows, "file_name", "id", "n") == expected
    assert export.rejected.isEmpty()


def test_parses_quoted_fields_and_preserves_whitespace(spark, tmp_path):
    fields = {
        '"a, ""b"""': 'a, "b"',
        " padded ": " padded ",
        '""': None,
        "back\\slash": "back\\slash",
        '"' + 'say ""hi"", ' * 5000 + '"': 'say "hi", ' * 5000,
    }
    lines = [f"{i},{field}" for i, field in enumerate(fields)]
    export = parse(
        spark, tmp_path, "n int, text string", {"a.csv": "\n".join(["n,text", *lines])}
    )
    assert values(export.rows, "n", "text") == list(enumerate(fields.values()))


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {"12": 12, "12.0": 12, "-3": -3},
            ["12.5", " 12", "12 pcs", "1e3", "99999999999", "n/a"],
        ),
        (
            "double",
            {"1.5": 1.5, "-2": -2.0},
            ['"1,204.50"', "$5", "NaN", "Infinity", "1d"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2024-02-30", "2024-2-1", "2024", "01/02/2024"],
        ),
        ("boolean", {"True": True, "False": False}, ["true", "1", "yes"]),
    ],
)
def test_unparsable_values_become_null(
    spark, tmp_path, data_type, readable, unreadable
):
    lines = [f"{i},{text}" for i, text in enumerate([*readable, *unreadable, ""])]
    export = parse(
        spark, tmp_path, f"n int, x {data_type}", {"a.csv": "\n".join(["n,x", *lines])}
    )
    assert [x for _, x in values(export.rows, "n", "x")] == [
        *readable.values(),
        *[None] * (len(unreadable) + 1),
    ]


def test_treats_only_first_line_as_header_and_rejects_wrong_field_counts(
    spark, tmp_path
):
    export = parse(
        spark,
        tmp_path,
        "id string, n int",
        {"a.csv": "id,n\nx,1\n\n\r\nx,1\nid,n\n,\nshort\nx,1,\n \n"},
    )
    assert values(export.rows, "id", "n") == [
        (None, None),
        ("id", None),
        ("x", 1),
        ("x", 1),
    ]
    assert values(export.rejected, "line", "found_fields") == [
        (" ", 1),
        ("short", 1),
        ("x,1,", 3),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_reads_large_file_across_input_splits(spark, tmp_path):
    text = "n,id\r\n" + "".join(f"{n},row\r\n" for n in range(3000))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        export = parse(spark, tmp_path, "id string, n int", {"large.csv": text})
    assert values(export.rows, "n") == list(range(3000))


def test_load_overwrites_tables_and_saves_rejected_lines(spark, tmp_path):
    source_dir = tmp_path / "exports"
    target_dir = str(tmp_path / "star")
    (source_dir / "shipments").mkdir(parents=True)
    (source_dir / "shipments" / "one.csv").write_text(
        "shipment_id,delay_days\nA,1\nA,1\nB,\nbroken\n"
    )
    (source_dir / "suppliers.csv").write_text("supplier_id\nS1\n")

    first_report = loading.load_star_schema(
        spark, str(source_dir), target_dir
    ).toArrow()
    report_df = loading.load_star_schema(spark, str(source_dir), target_dir)

    assert_same_table(report_df, first_report)
    counts = {(row[0], row[1]): tuple(row[2:]) for row in report_df.collect()}
    assert len(counts) == 61
    assert counts["shipments", "delay_days"] == (3, 1, 1, 1)
    assert counts["suppliers", "tier"] == (1, 0, 1, 0)
    assert counts["inventory", "record_id"] == (0, 0, 0, 0)
    assert values(Tables(spark, target_dir)["shipments"], "shipment_id") == [
        "A",
        "A",
        "B",
    ]
    assert values(
        spark.read.parquet(f"{target_dir}/rejected/shipments"), "file_name", "line"
    ) == [("one.csv", "broken")]
    assert spark.read.parquet(f"{target_dir}/calendar.parquet").count() == 731


def test_read_shipment_files_writes_rejected_lines(spark, tmp_path):
    (tmp_path / "shipments.csv").write_text("status,shipment_id\nLost,A\nbroken\n")
    shipments_df = loading.read_shipment_files(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert values(shipments_df, "file_name", "shipment_id", "status") == [
        ("shipments.csv", "A", "Lost")
    ]
    assert values(
        Output.of(spark, str(tmp_path / "out"), "read_shipment_files").read("rejected"),
        "line",
    ) == ["broken"]


def test_missing_source_raises_before_writing_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        loading.load_star_schema(
            spark, str(tmp_path / "nowhere"), str(tmp_path / "star")
        )
    assert not (tmp_path / "star").exists()


def test_maps_header_alias_to_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,n\nx,1\n")
    export = read_export(
        spark,
        [str(tmp_path)],
        StructType.fromDDL("hub string, n int"),
        headings={"hub": "name"},
    )
    assert values(export.rows, "hub", "n") == [("x", 1)]


def test_new_session_reads_published_view_and_sees_reloaded_data(spark, tmp_path):
    header = "shipment_id,product_id,supplier_id,origin_warehouse_id,destination_warehouse_id,ship_date,status"
    exports = {
        "suppliers": "supplier_id\nS\nS\n",
        "products": "product_id\nP\n",
        "warehouses": "warehouse_id\nW\n",
        "shipments": f"{header}\nA,P,S,W,W,2023-02-01,Delivered\nB,P,,W,W,2023-05-01,Lost\n",
    }
    for name, text in exports.items():
        (tmp_path / f"{name}.csv").write_text(text)
    source_dir = str(tmp_path)
    target_dir = str(tmp_path / "database")

    def run_in_new_session(query):
        session = spark.newSession()
        open_database(session, target_dir)
        return sorted(value for (value,) in session.sql(query).collect())

    quarterly_df = loading.build_reporting_database(spark, source_dir, target_dir)
    assert sorted(quarterly_df.collect()) == [
        ("FY2023-Q1", 1, 2, 0, 1, 0, None, 0),
        ("FY2023-Q2", 1, 0, 0, 0, *[None] * 3),
    ]
    assert run_in_new_session("SELECT shipment_id FROM shipment_view") == ["A", "A"]
    assert run_in_new_session("SELECT row_count FROM table_rows") == [
        0,
        0,
        1,
        1,
        2,
        2,
        2,
        731,
    ]

    (tmp_path / "shipments.csv").write_text(
        f"{header}\nC,P,S,W,W,2024-02-01,Delivered\n"
    )
    loading.load_star_schema(spark, source_dir, target_dir)
    assert run_in_new_session("SELECT shipment_id FROM shipment_view") == ["C", "C"]
