"""Generate a small test dataset dominated by edge cases.

Values are drawn from short lists to produce many ties, duplicates and conflicting current rows.
All data is synthetic, and the archives, CSVs and manifests are corrupted on purpose.
"""

import json
from datetime import timedelta
from itertools import product
from random import Random

from revisory.tables import METRIC_COLUMNS
from tests import builders as make
from tests import sequential
from tests.builders import PEOPLE, WORK, at

AREA_NAMES = (
    "Ash, North",
    "Ash, North ",
    " Birch, Upper, South",
    'Cedar "Old Town"|East',
    "Dal\\e, West ",
    "Élm \U0001d504, Ｗest",
    "Fir\r\nGrove, South  ",
    "Gorse, ",
    "  ",
)
YEARS = (2017, 2019, 2020, 2022, 2023)
RELEASE_DATES = ("2023-01-10", "2024-01-10", "2024-06-30", "2025-01-10")
POPULATION_VALUES = (0, 800, 800, 801, 804, 1600, 2000, 2001)
RATES = ("0", "5.05", "6.1", "6.1", "6.15", "6.25", "12.2", "60.125")


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return _histories(rng) | _generate_load_tables(rng) | _generate_landing_tables(rng)


def _histories(rng: Random) -> dict[str, list[dict]]:
    population, labour = [], []
    for area, year, metric in product(
        range(24), YEARS, (None, *METRIC_COLUMNS, "Other")
    ):
        if rng.random() < 0.12 or (area, bool(metric)) in ((22, True), (23, False)):
            continue
        start_dates = sorted(rng.choices(RELEASE_DATES, k=rng.choice((1, 1, 2, 4))))
        for version_index, (start, end) in enumerate(
            zip(start_dates, [*start_dates[1:], None])
        ):
            value = rng.choice(RATES if metric else POPULATION_VALUES)
            name = (
                rng.choice(AREA_NAMES[area % 9 :][:2])
                if area < 14
                else f"Place {area}, West"
            )
            unit = "Percent" if metric else "Persons"
            hash_fields = [name, make.make_dguid(area), year, metric, value, unit]
            row = make.version(area, year, value, metric, start, end) | {
                "cma_name": name,
                "province_name": name.split(", ")[-1],
                "record_hash": make.sha256(
                    "|".join(str(field) for field in hash_fields if field is not None)
                ),
                "batch_id": make.batch_id(
                    f"old {version_index}", WORK if metric else PEOPLE
                ),
            }
            if rng.random() < 0.1:
                row["valid_to_ts"] = rng.choice((None, *map(at, RELEASE_DATES)))
                row["is_current"] = rng.random() < 0.7
            (labour if metric else population).append(row)
    return {"population_history": population, "labour_history": labour}


def _generate_records(rng: Random, table_id: str) -> list[list]:
    records = []
    for area, year in rng.sample(list(product((0, 1, 2, 30), (2019, 2023))), 4):
        name = AREA_NAMES[area % 9]
        if table_id == WORK:
            for metric in rng.sample([*METRIC_COLUMNS, "Other"], 5):
                value = rng.choice(
                    (*RATES, "6.10", " 61E-1 ", "6.0995", "..", None, "1e15")
                )
                records.append(make.make_labour_record(area, year, metric, value, name))
            continue
        records.append(
            make.make_population_record(
                area, year, rng.choice((*POPULATION_VALUES, "8e2", "800.5")), name
            )
        )
        for age_group in rng.choices(
            ("0 to 14 years", "15 to 64 years", "65 years and older"), k=5
        ):
            record = make.make_population_record(
                area, year, rng.choice((*POPULATION_VALUES, "1,600")), name
            )
            record[3:5] = (
                rng.choice(("Total - gender",) * 4 + ("Men+", None)),
                age_group,
            )
            records.append(record)
    match rng.randrange(14):
        case 0:
            records.append([f"0{records[0][0]}", *records[0][1:]])
        case 1:
            records[0][1] = None
        case 2:
            records = [[*record[:2], "2021S0504001", *record[3:]] for record in records]
    return records


def _generate_load_tables(rng: Random) -> dict[str, list[dict]]:
    control_rows = []
    raw_rows = []
    ledger_rows = []
    quality_rows = []
    outcome_rows = []
    release_times = (
        "2025-03-01",
        "2025-06-01T00:00:00Z",
        "2025-12-01 08:30:00-05:00",
        "2026-01-20",
    )
    invalid_overrides = (
        {"source_record_count": "n/a"},
        {"source_record_count": " 2.5"},
        {"ingested_at_utc": "2026-02-30T00:00:00Z"},
        {"data_csv_sha256": make.sha256("x") + "\n"},
        {"manifest_path": "elsewhere/manifest.json"},
        {"table_id": "77-70-7001-01"},
    )
    for label in [*range(70), "old 0", "old 1"]:
        table_id = rng.choice((PEOPLE, WORK))
        records = _generate_records(rng, table_id)
        valid_control_row = make.make_control_row(
            label, len(records), None, table_id=table_id
        )
        for _ in range(rng.choice((0, 1, 1, 1, 2, 3)) if isinstance(label, int) else 0):
            loaded_at = at("2026-01-04T23:59:59") + timedelta(rng.choice((0, 1, 7, 8)))
            released_at = rng.choice(
                (*release_times, *release_times[2:], None, "not recorded")
            )
            row = valid_control_row | {
                "source_loaded_at": loaded_at,
                "source_last_modified_utc": released_at,
            }
            row |= rng.choice(invalid_overrides) if rng.random() < 0.2 else {}
            control_rows += [row] * rng.choice((1, 1, 2))
        batch_rows = make.make_raw_rows(valid_control_row, records)
        for row in batch_rows:
            row["source_loaded_at"] += timedelta(rng.randrange(9))
            row["source_row_number"] = rng.choice(
                (row["source_row_number"],) * 9 + (-1, 64)
            )
        raw_rows += rng.choice([batch_rows] * 10 + [[], batch_rows[1:], batch_rows * 2])
        if rng.random() < 0.4 or isinstance(label, str):
            status = rng.choice(
                ("PUBLISHED", "QUARANTINED", "QUARANTINED", "PROCESSING")
            )
            # A reprocessed batch may have a very different release time recorded in the ledger.
            released_at = (
                "2025-06-01" if status == "PUBLISHED" else rng.choice(("2020", "2030"))
            )
            processed_at = rng.choice(
                (None, "2025-06-01T00:00:01.1", "2026-01-05T23:59:59")
            )
            ledger_rows.append(
                make.make_ledger_row(
                    valid_control_row, status, f"{released_at}-01-01"[:10], processed_at
                )
            )
            audit_fields = {
                "batch_id": valid_control_row["batch_id"],
                "run_id": "earlier run",
            }
            count_columns = (
                "source_records",
                "valid_records",
                "published_records",
                "filtered_records",
            )
            if rng.random() < 0.6:
                counts = {name: rng.randrange(3) for name in count_columns}
                outcome_rows.append(
                    audit_fields
                    | counts
                    | {"recorded_at": at(rng.choice(RELEASE_DATES))}
                )
            for name, severity in (("A", "ERROR"), ("B", "error"), ("C", "ERROR")):
                passed = rng.random() < 0.5
                checked_at = at(rng.choice(RELEASE_DATES))
                result = {"passed": passed, "checked_at": checked_at}
                quality_rows.append(
                    audit_fields | result | {"check_name": name, "severity": severity}
                )
    return {
        "batch_control": control_rows,
        "source_rows": raw_rows,
        "batch_ledger": ledger_rows,
        "quality_log": quality_rows,
        "outcome_log": outcome_rows,
    }


def _generate_archives(rng: Random) -> list[bytes]:
    valid_csv = make.csv_bytes([make.HEADER, make.make_population_record(0, 2023, 5)])
    edge_case_records = [["2023", " a\\", "NULL", "null", ""], [], [""], ["x"] * 20]
    archive_members = [
        {},
        {"notes.txt": valid_csv, "dir.csv/": b"", "METADATA/table.csv": valid_csv},
        {"a.csv": valid_csv, "b.CSV": valid_csv},
        {"../../escape.CSV": valid_csv},
        {"t.csv": b""},
        {"t.csv": b"\xef\xbb\xbf"},
        {"t.csv": make.csv_bytes([make.HEADER]) + b"\n\r\n"},
        {"t.csv": valid_csv.replace(b"GEO", b"geo").replace(b"VALUE", b"VALUE ")},
        {"t.csv": valid_csv + b"\xff\n"},
        {"t.csv": valid_csv + b'"never closed\n'},
        {"t.csv": valid_csv + b'"closed"early\n'},
        {
            "t.csv": b"\xef\xbb\xbf\n"
            + make.csv_bytes([make.HEADER[::-1], *edge_case_records], "\r\n")
        },
        {
            "t.csv": make.csv_bytes([[*make.HEADER, "STATUS"], ['5" pipe']]).replace(
                b'""', b"'"
            )
        },
    ]
    valid_zip = make.zip_bytes({"t.csv": valid_csv})
    corrupt_zips = [
        b"",
        b"not a zip",
        valid_zip[:-30],
        valid_zip.replace(b"Persons", b"Parsons"),
    ]
    releases = [
        make.make_release_archive(*_generate_records(rng, PEOPLE)) for _ in range(50)
    ]
    return [*releases, *corrupt_zips, *map(make.zip_bytes, archive_members)]


def _generate_landing_tables(rng: Random) -> dict[str, list[dict]]:
    last_modified_values = (
        None,
        "junk",
        "4 Feb 2026 15:41:43",
        "Wed, 11 Feb 2026 09:15:14 -0500",
    )
    downloads = []
    for content in _generate_archives(rng):
        for _ in range(rng.choice((1, 1, 3))):
            metadata = {
                "table_id": rng.choice((PEOPLE,) * 15 + ("77-70-7001-01",)),
                "source_url": rng.choice(("https://tables.example/a", ' odd, "url" ')),
                "source_last_modified": rng.choice(last_modified_values),
                "fetched_at": at(
                    rng.choice(("2026-02-16T14:00", "2026-02-16T13:00:00.25"))
                ),
            }
            downloads.append(make.make_download(len(downloads), content, **metadata))

    def override_fields(**overrides: object):
        return lambda content: json.dumps(json.loads(content) | overrides).encode()

    def without_marker(mutations: dict) -> dict:
        return mutations | {"_READY.csv": None}

    manifest_mutations = [
        lambda content: content[:-9],
        lambda content: content + b"] trailing",
        lambda content: b"[" + content + b"]",
        lambda content: content.replace(b"population", b"popul\xe4tion"),
        lambda content: content.replace(b'"role": "data_csv"', b'"role": "other"'),
        lambda content: content.replace(b'"status": "READY"', b'"note": {"a": 1}'),
        override_fields(source_record_count="7"),
        override_fields(source_record_count=0),
        override_fields(source_columns=["GEO", None]),
        override_fields(subject=7),
        override_fields(status=None),
        override_fields(ingested_at_utc="soon"),
        override_fields(data_csv=None),
        override_fields(batch_id="another"),
        override_fields(source_columns=make.HEADER[:3]),
        override_fields(source_columns=make.HEADER[::-1]),
        override_fields(source_columns=[*make.HEADER, "STATUS"]),
    ]
    batch_mutations = [
        *({"manifest.json": mutate} for mutate in (None, *manifest_mutations)),
        *(
            without_marker({"manifest.json": mutate})
            for mutate in (None, manifest_mutations[0], manifest_mutations[5])
        ),
        without_marker({"manifest.json": None, "data.csv": None}),
        without_marker({"data.csv": lambda content: content[:-5]}),
        without_marker({"source.zip": lambda content: b""}),
        {"data.csv": None},
        {"data.csv": lambda content: content + b'"'},
        {"data.csv": lambda content: content.replace(b"800", b"900")},
        {"_READY.csv": lambda content: b""},
        {"_READY.csv": lambda content: content + content.split(b"\n")[1]},
        {"_READY.csv": lambda content: content + b"a,b\n"},
        {"_READY.csv": lambda content: content + b'"open'},
        {"_READY.csv": lambda content: content.replace(b",population,", b',"NULL",')},
        *({} for _ in range(5)),
    ]
    files = {"stray.txt": b"", "releases/_READY.csv": b"header\n"}
    for content, mutations in zip(
        dict.fromkeys(row["content"] for row in downloads), batch_mutations
    ):
        prior_download = make.make_download(0, content)
        sequential.land_downloads([prior_download], make.CATALOG, files)
        batch_dir = sequential.get_batch_location(prior_download)[1]
        for name, mutate in mutations.items():
            original = files.pop(batch_dir + name)
            if mutate:
                files[batch_dir + name] = mutate(original)
    files |= {
        batch_dir + "_READY.csv.tmp": b"stray",
        batch_dir + "nested/manifest.json": b"{}",
    }
    objects = [
        {"path": path, "content": content, "written_at": at(rng.choice(RELEASE_DATES))}
        for path, content in files.items()
    ]
    return {"source_archives": downloads, "landing_objects": objects}
