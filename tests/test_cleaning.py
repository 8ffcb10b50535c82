"""Tests for parsing raw listings and property sheets, compared with a plain Python reference."""

import csv
import io
from collections import defaultdict
from datetime import date

import pytest

from letmill.plans.cleaning.fields import resolve_photo_urls
from letmill.plans.cleaning.records import clean_raw_listings
from letmill.plans.cleaning.sheets import details_amenity_counts, load_details_csv
from letmill.schemas import SHEET_FIELDS
from tests.plain import values
from tests.plain.values import UNPARSEABLE, clean, none_if_unparseable
from tests.support import (
    assert_same_rows,
    make_timestamp,
    read_table_rows,
    collect_sorted_tuples,
    write_tables,
)

NUMBER_PARSERS = {
    **dict.fromkeys(
        ["price", "deposit", "servicecosts", "livingsurface", "totalvolume"], "amount"
    ),
    **dict.fromkeys(["rooms", "bedrooms", "bathrooms", "totalfloors"], "count"),
    "construction_year": "year",
    **dict.fromkeys(["lat", "lon"], "number"),
}
DUTCH_MONTHS = "januari februari maart april mei juni juli augustus september oktober november december".split()


def read_deduplicated_rows(data_dir, table, key):
    return list({row[key]: row for row in read_table_rows(data_dir, table)}.values())


def typed_record(raw):
    raw = raw | {"livingsurface": clean(raw["livingsurface"]) or raw["other_surface"]}
    numbers = {
        name: values.number(parser, raw[name], name)
        for name, parser in NUMBER_PARSERS.items()
    }
    errors = [
        name
        for name, value in numbers.items()
        if value is UNPARSEABLE and name != "price"
    ]
    errors += [name for name in ("title", "url") if not clean(raw[name])]
    status = values.status(raw["status"])
    return {
        **{name: raw[name] for name in ("record_id", "source", "crawl_id")},
        **{name: none_if_unparseable(value) for name, value in numbers.items()},
        **values.street(raw["title"]),
        **values.address(raw["address"]),
        "title": clean(raw["title"]),
        "status": status,
        "errors": ",".join(sorted(errors)),
        "outcome": "rented" if status == "rented" else "rejected" if errors else "kept",
    }


def test_raw_listings_are_parsed_and_split_by_outcome(spark, data_dir, tmp_path):
    raw = read_deduplicated_rows(data_dir, "raw_listings", "record_id")
    expected = list(map(typed_record, raw))
    assert_same_rows(clean_raw_listings(spark, data_dir, str(tmp_path)), expected)

    accepted = [
        {"id": row["url"], "countryid": 1}
        for row, typed in zip(raw, expected)
        if typed["outcome"] == "kept"
    ]
    rejected = [
        {"record_id": row["record_id"], "errors": row["errors"]}
        for row in expected
        if row["outcome"] == "rejected"
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "listings")).select("id", "countryid"),
        accepted,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("record_id", "errors"),
        rejected,
    )


def test_resolves_photo_urls(spark, data_dir):
    expected = []
    for row in read_deduplicated_rows(data_dir, "raw_listings", "record_id"):
        urls = values.urls(row["photos"], row["url"], keep_absolute=True)
        expected.append(
            {
                "record_id": row["record_id"],
                "photos": ";".join(urls),
                "photo_count": len(urls),
            }
        )
    assert_same_rows(resolve_photo_urls(spark, data_dir), expected)


def reference_parse_sheet_records(file):
    return list(
        filter(None, csv.reader(io.StringIO(file["csv_text"] or "", newline="")))
    )[1:]


def parse_dutch_date(text):
    try:
        day, month, year = (text or "").lower().split()
        return date(int(year), DUTCH_MONTHS.index(month) + 1, int(day))
    except ValueError:
        return None


def cast_sheet_record(record):
    sheet = {
        name: None if clean(value) == "N/A" else clean(value)
        for name, value in zip(SHEET_FIELDS, record)
    }
    amount_cols = ("price", "living_area", "contents", "backyard_area")
    count_cols = ("rooms", "bathrooms", "floors")
    return {
        **{
            name: sheet[name]
            for name in ("street", "house_number", "place", "status", "energy_label")
        },
        **{
            name: none_if_unparseable(values.number("amount", sheet[name], name))
            for name in amount_cols
        },
        **{
            name: none_if_unparseable(
                values.number("count", sheet[f"number_of_{name}"], name)
            )
            for name in count_cols
        },
        "zipcode": sheet["zipcode"] and "".join(sheet["zipcode"].split()),
        "bedrooms": values.bedrooms(sheet["number_of_rooms"]),
        "offered_since": parse_dutch_date(sheet["offered_since"]),
        "available_date": values.parse_numeric_date(
            (sheet["acceptance"] or "").partition("Beschikbaar per ")[2]
        ),
        "image_count": len(list(filter(clean, (sheet["images"] or "").split(",")))),
    }


def check_sheets(spark, data_dir, out_dir):
    files = read_deduplicated_rows(data_dir, "sheet_files", "file_id")
    expected, malformed = [], []
    for file in files:
        for record_no, record in enumerate(reference_parse_sheet_records(file), 1):
            key = {"file_id": file["file_id"], "record_no": record_no}
            if len(record) == len(SHEET_FIELDS):
                expected.append(
                    key | {"source": file["source"]} | cast_sheet_record(record)
                )
            else:
                malformed.append(key)
    assert_same_rows(load_details_csv(spark, data_dir, str(out_dir)), expected)
    assert_same_rows(
        spark.read.json(str(out_dir / "quarantine")).select("file_id", "record_no"),
        malformed,
    )

    files.sort(key=lambda file: (file["exported_at"], file["file_id"]))
    sources_by_amenity = defaultdict(list)
    for source, file in {
        file["source"]: file for file in files if file["csv_text"] is not None
    }.items():
        for record in {
            tuple(record)
            for record in reference_parse_sheet_records(file)
            if len(record) == len(SHEET_FIELDS)
        }:
            for field in (
                "bathroom_amenities",
                "garden",
                "insulation",
                "location",
                "specifically",
            ):
                for amenity in {
                    token.strip().lower()
                    for token in record[SHEET_FIELDS.index(field)].split(",")
                } - {"", "n/a"}:
                    sources_by_amenity[field, amenity].append(source)
    counts = [
        (*key, len(sources), len(set(sources)))
        for key, sources in sources_by_amenity.items()
    ]
    assert collect_sorted_tuples(
        details_amenity_counts(spark, data_dir), "*"
    ) == sorted(counts, key=repr)


def test_sample_sheets_match_reference(spark, data_dir, tmp_path):
    check_sheets(spark, data_dir, tmp_path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_edge_cases_match_reference(spark, tmp_path, line_end):
    # Synthetic fields: line breaks and escaped quotes in quoted fields, and a bare quote in an unquoted field.
    fields = [
        '"a,\r\n\r\n""b"", N/A ,A"',
        '5" tegel',
        '""',
        '""""',
        "N/A",
        "\\",
        '"' + 'x"" ' * 20_000 + '"',
    ]
    records = [",".join([field] * len(SHEET_FIELDS)) for field in fields]
    lines = [
        "\N{BYTE ORDER MARK}" + ",".join(SHEET_FIELDS),
        *records,
        "",
        " ",
        records[0],
        records[0] + ",",
        "," * 28,
    ]
    files = [
        {
            "file_id": n,
            "source": "a",
            "exported_at": make_timestamp(days=n),
            "csv_text": text,
        }
        for n, text in enumerate(["", lines[0], line_end.join(lines), None])
    ]
    check_sheets(spark, write_tables(tmp_path, sheet_files=files * 2), tmp_path / "out")
