"""Tests for parsing and staging delivery files. All file contents, including corrupt records, are synthetic."""

from datetime import date, timedelta

from taktline import schemas
from taktline.plans import stage
from taktline.sources import din
from taktline.sources.store import TableStore
from tests.builders import NOON, collect_sorted, make_table

STOPS_DIN = (
    "\r\n"
    "  PLACE ;Stop_Nr;VERSION;EXTRA;STOP_NAME;\r\n"
    'Altdorf ;  +007;  1;x;"Mühle"  ;\r\n'
    "   \n"
    "Altdorf;8;1\n"
    ";9x;1;;Hbf;;surplus\n"
    "Neustadt;99999999999999999999;;;Post\n"
    "Neustadt;\t4;1;;Tab"
)


def make_delivery_files(spark, *file_specs):
    records = [
        {
            "file_id": file_id,
            "file_name": name,
            "file_bytes": text.encode("latin-1"),
            **(overrides[0] if overrides else {}),
        }
        for file_id, (name, text, *overrides) in enumerate(file_specs)
    ]
    return make_table(spark, schemas.DELIVERY_FILES, records)


def test_fields_are_matched_by_name_and_malformed_records_are_flagged(spark):
    records_df = din.parse_typed_records(
        din.split_files_into_blocks(
            make_delivery_files(spark, ("rec_stop.din", STOPS_DIN))
        ),
        schemas.STAGING["rec_stop"],
    )
    assert collect_sorted(
        records_df, "file_line", "stop_nr", "stop_name", "place", "bad_column"
    ) == [
        (3, 7, '"Mühle"', "Altdorf", None),
        (5, 8, None, "Altdorf", None),
        (6, None, "Hbf", None, "stop_nr"),
        (7, None, "Post", "Neustadt", "version"),
        (8, None, "Tab", "Neustadt", "stop_nr"),
    ]


def test_parses_dates_in_basic_and_extended_iso_formats(spark):
    days = ["20240229", "2024-02-29", "20230229", "2024-0229", "2024-2-9", "2024"]
    text = "VERSION;DAY_TYPE_NR;DAY\n" + "".join(f"1;1;{day}\n" for day in days)
    records_df = din.parse_typed_records(
        din.split_files_into_blocks(make_delivery_files(spark, ("a.din", text))),
        schemas.STAGING["calendar_of_the_company"],
    )
    assert (
        collect_sorted(records_df, "day", "bad_column")
        == [(None, "day")] * 4 + [(date(2024, 2, 29), None)] * 2
    )


def test_only_the_latest_copy_of_a_din_file_is_profiled(spark):
    files_df = make_delivery_files(
        spark,
        ("zones.v2.din", "CODE\nsame time, lower id"),
        ("zones.v2.din", "CODE;;GRÖSSE\n007;unnamed;\nÄ\nÄ\n7"),
        ("zones.v2.din", "CODE\nearlier", {"received_at": NOON - timedelta(seconds=1)}),
        ("bare.din", "A;\r\n"),
        ("empty.din", " \n"),
        ("notes.txt", "B\n1"),
    )
    assert collect_sorted(
        din.profile_columns(din.split_files_into_blocks(files_df)).drop(*din.FILE_KEY)
    ) == [
        ("bare", "a", 0, 0, 0, None),
        ("zones", "code", 4, 4, 3, "Ä"),
        ("zones", "grösse", 4, 0, 0, None),
    ]


def test_large_file_parses_identically_from_table_and_file_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "30000"})
    row_count = 40 * din.LINES_PER_BLOCK + 17
    text = (
        " \r\n" * 11_000
        + "NAME;NUMBER;\r\n"
        + "".join(f"Tür;{number};\r\n" for number in range(row_count))
    )
    (tmp_path / "42").mkdir()
    (tmp_path / "42" / "long list.din").write_bytes(text.encode("latin-1"))
    (tmp_path / "42" / "long list.din.bak").write_bytes(b"NAME\nignored")
    expected = [
        (42, "long list.din", 11_002 + number, "Tür", str(number))
        for number in range(row_count)
    ]
    table_blocks_df = din.split_files_into_blocks(
        make_delivery_files(spark, ("long list.din", text, {"delivery_id": 42}))
    )
    for blocks_df in (
        table_blocks_df,
        din.read_blocks_from_folders(spark, str(tmp_path)),
    ):
        assert blocks_df.count() > 3
        assert (
            collect_sorted(
                din.parse_text_records(blocks_df, ["name", "number"]).drop("raw_line")
            )
            == expected
        )


def test_restaging_replaces_only_the_matching_delivery(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    branch_file = ("branch.din", "VERSION;BRANCH_NR\n1;5")
    first_release = stage.stage_files(
        make_delivery_files(
            spark,
            ("rec_stop.din", STOPS_DIN),
            branch_file,
            (*branch_file, {"delivery_id": 2}),
        ),
        store,
    )
    assert collect_sorted(
        first_release[stage.QUARANTINE_TABLE], "file_line", "bad_column", "raw_line"
    )[0] == (
        6,
        "stop_nr",
        ";9x;1;;Hbf;;surplus",
    )

    staged = stage.stage_files(
        make_delivery_files(spark, ("rec_stop.din", "VERSION;STOP_NR\n2;70")), store
    )
    assert collect_sorted(staged["rec_stop"], "delivery_id", "stop_nr") == [(1, 70)]
    assert collect_sorted(staged["branch"], "delivery_id", "branch_nr") == [(2, 5)]
    assert staged[stage.QUARANTINE_TABLE].isEmpty()


def test_unknown_files_are_staged_as_text(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    stage.stage_files(
        make_delivery_files(
            spark,
            ("fares.v2.din", "CODE;\n007;", {"delivery_id": 2}),
            ("notes.din", "A\n1"),
        ),
        store,
    )
    edge_case_files = [
        ("../odd name.din", "A\n1"),
        ("twice.din", "FILE_LINE;;FILE_LINE;Ä\n01;x;2;"),
    ]
    staged = stage.stage_files(
        make_delivery_files(
            spark, ("fares.din", "FROM;CODE\nSüd;08"), *edge_case_files
        ),
        store,
    )
    assert collect_sorted(
        stage.get_untyped_table(staged, "fares"), "delivery_id", "fields.*"
    ) == [(1, "08", "Süd"), (2, "007", None)]
    assert stage.get_untyped_table(staged, "notes").isEmpty()
    assert stage.get_untyped_table(staged, "").first().fields.asDict() == {"a": "1"}
    assert stage.get_untyped_table(staged, "twice").first().fields.asDict() == {
        "file_line": "01",
        "ä": None,
    }


def test_each_file_gets_separate_table_regardless_of_header_or_other_files(
    spark, tmp_path
):
    wide_file = (
        "Übergänge.din",
        ";".join(f"C{number}" for number in range(1200)) + "\n" + "x;" * 1200,
    )
    staged = stage.stage_files(
        make_delivery_files(spark, ("zonen.din", "GRÖSSE\n01"), wide_file),
        TableStore(spark, str(tmp_path)),
    )
    zones_df = stage.get_untyped_table(staged, "zonen")
    assert collect_sorted(zones_df, "fields.`grösse`") == [("01",)]
    assert [path.split("/")[-2] for path in zones_df.inputFiles()] == ["part=zonen"]
    assert stage.get_untyped_table(staged, "Übergänge").first().fields == ("x",) * 1200
