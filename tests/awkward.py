"""Small edge-case input tables with low-cardinality values to force frequent key collisions.

All data is synthetic, including the malformed JSON and CSV.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallytree.schemas import (
    CELLS,
    LEGACY_SHEET_COLUMNS,
    RESOURCES,
    SHEET_COLUMNS,
    TABLES,
)

PROJECTS = [f"p{number}" for number in range(14)] + ["P1", "", "p|é", 'p"\\']
FOLDERS = [str(number) for number in (21, 210, 121, *range(30, 44))]
ORGANIZATIONS = ["10", "110", "11"]
NAMES = [None, "", "Retail", "retail", "Kim's team", 'a"b\\c', "x/y", "}, {"]
NAMES += ["É", "\U0001f333", "～", "\x1f\n"]
MODELS = [None, "", "a", "A", "b", 'q"', "～", "\U0001f333", "\t"]
SCORES = [None, "", "0", "0.0", "0.5", "0.50", "0.9", "10", "9"]
SCORES += ["1.", ".5", "-1", "7.5E-4", "NaN", "0.5\n", "\x01\\"]
RESOURCE_TYPES = [
    "project",
    "compute engine",
    "storage",
    "bigtable",
    "bigquery",
    "bigquery",
]
RESOURCE_KINDS = [
    "project",
    "instance",
    "bucket",
    "kv_instance",
    "dataset",
    "table",
    "queue",
]
LABEL_KEYS = ["env", "Env", "team", "É", "é", ""]
LABEL_VALUES = ["prod", "Prod", "dev", "", 'a,"b"']
DAYS = [
    datetime(2018, 12, 31),
    datetime(2019, 1, 1),
    datetime(2019, 3, 10),
    datetime(2019, 4, 30),
]
DAYS += [datetime(2019, 5, 12) + timedelta(days) for days in range(24)]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every declared table as Parquet, using an empty table for any not provided."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


class EdgeCaseGenerator(random.Random):
    """Random input table generator. Each seed produces a different mix of the same edge cases."""

    def tables(self) -> dict[str, list[dict]]:
        return {
            "billing": self.billing(),
            "org_nodes": self.nodes(),
            "project_list": [
                {"line": self.typed([*PROJECTS, "21", "gone"])} for _ in range(30)
            ],
            "ancestry_responses": self.with_copies([self.reply(n) for n in range(120)]),
            "project_hierarchy": self.with_copies(
                [self.stored_row() for _ in range(36)]
            ),
            "hierarchy_dump": [{"line": self.saved_lookup()} for _ in range(80)],
            "name_updates": [
                self.name_update(seq) for seq in self.sample(range(999), 160)
            ],
            "cloud_resources": self.resources(),
            "label_sheet": [
                {"row_no": n, **self.request()} for n in self.sample(range(9999), 900)
            ],
            "label_uploads": [self.upload(n) for n in self.sample(range(99), 40)],
            "member_scores": self.with_copies(
                list(map(self.score, self.sample(range(9999), 700)))
            ),
            "member_cells": self.cells(),
        }

    def maybe(self, value, null_probability: float = 0.1):
        return None if self.random() < null_probability else value

    def several(self, factory, max_size: int) -> list | None:
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_size))]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def typed(self, values: list[str]) -> str | None:
        padding = ["", "", "", "", " ", "\t", "\xa0", "　"]
        text = self.choice(padding) + self.choice(values) + self.choice(padding)
        return text if self.random() > 0.06 else self.choice([None, "", " "])

    def damaged(self, text: str) -> str | None:
        invalid = [
            None,
            "",
            " ",
            "null",
            text[:-1],
            text[:-9],
            text + " x",
            text * 2,
            f"[{text}]",
        ]
        return (
            text
            if self.random() > 0.25
            else self.choice([*invalid, text.replace('"', "'")])
        )

    def time(self) -> datetime:
        hours = self.choice([0, 0, 1, 2, 6, 23])
        microseconds = self.choice([0, 0, 0, 1, -1])
        return self.choice(DAYS) + timedelta(hours=hours, microseconds=microseconds)

    def amount(self) -> float:
        return self.choice(
            [0.0, 0.1, 0.2, 0.000001, 0.5, 2.5, 10.0, -3.3, 77.777777, 1234.567891]
        )

    def path(self) -> str:
        ids = [
            self.choice(ORGANIZATIONS),
            *self.choices(FOLDERS[:5], k=self.randint(0, 6)),
        ]
        return (
            self.choice(["/", "/", "", "//"])
            + self.choice(["/", "/", "//"]).join(ids)
            + "/"
        )

    def billing(self) -> list[dict]:
        paths = [None, "", "/", "10", *(self.path() for _ in range(30))]
        project_paths = {
            p: self.sample(paths, self.randint(1, 6)) for p in [*PROJECTS, "gone", None]
        }
        rows = [self.charge(project_paths) for _ in range(900)]
        reingested = [
            row | {"ingest_date": row["ingest_date"] + timedelta(40)}
            for row in rows[:60]
        ]
        near_duplicates = [row | {"system_labels": [None]} for row in rows[50:80]]
        return self.with_copies(rows + reingested + near_duplicates)

    def charge(self, project_paths: dict) -> dict:
        project = "p1" if self.random() < 0.3 else self.choice(list(project_paths))
        account = list(project_paths).index(project) * 3 // 2 + self.choice(
            [0, 0, 0, 1]
        )
        start = self.time()
        return {
            "billing_account_id": f"account-{account}",
            "service": self.maybe({"id": self.choice(["s1", "s2", "s3", "", None])}),
            "sku": self.maybe({"id": self.choice(["k1", "k1", "k2", None])}),
            "usage_start_time": start,
            "usage_end_time": start
            + timedelta(hours=self.choice([1, 1, 1, 24, 0, -30, 60])),
            "project": self.maybe(
                {
                    "id": project,
                    "name": self.maybe("n"),
                    "ancestry_numbers": self.choice(project_paths[project]),
                },
                0.03,
            ),
            "labels": self.several(
                lambda: {
                    "key": self.maybe(self.choice(LABEL_KEYS)),
                    "value": self.maybe(self.choice("x ")),
                },
                3,
            ),
            "system_labels": self.choice([None, []]),
            "location": self.choice([None, {}, {"region": "north"}]),
            "cost": self.amount(),
            "currency": self.choice(["USD", "USD", "USD", "JPY"]),
            "currency_conversion_rate": self.choice(
                [1.0] * 12 + [110.5] * 12 + [None, 0.0, -1.0]
            ),
            "usage": self.maybe(
                {"amount": self.maybe(3.0), "amount_in_pricing_units": start.hour}
            ),
            "credits": self.several(
                lambda: {
                    "name": self.choice(["promo", "promo", "", " Gross", None]),
                    "amount": self.maybe(-self.amount()),
                },
                3,
            ),
            "invoice": self.maybe({"month": self.maybe(start.strftime("%Y%m"))}),
            "cost_type": self.choice(["regular", "regular", "tax", "Tax", None]),
            "ingest_date": start.date()
            + timedelta(self.choice([0, 1, 1, 7, 7, 8, 30, -25])),
        }

    def nodes(self) -> list[dict]:
        parents = {"10": None, "110": None, "11": "10"}
        parents |= {"70": "71", "71": "72", "72": "70", "73": "73"}
        parents |= {"69": "71", "68": "69", "74": "absent", "75": None}
        for index, folder in enumerate(FOLDERS):
            parents[folder] = self.choice(
                [*ORGANIZATIONS, "75", *FOLDERS[:index][-2:] * 5]
            )
        candidate_parents = [None, "absent", "p0", *parents]
        parents |= {project: self.choice(candidate_parents) for project in PROJECTS}
        node_types = dict.fromkeys(ORGANIZATIONS, "organization") | dict.fromkeys(
            PROJECTS, "project"
        )
        node_types["33"] = "group"
        return [
            {
                "node_id": node,
                "node_type": node_types.get(node, "folder"),
                "parent_id": parent,
                "display_name": self.choice(NAMES),
            }
            for node, parent in parents.items()
        ]

    def reply(self, response_id: int) -> dict:
        project = self.choice(PROJECTS)
        entries = [{"type": "project", "id": project}]
        folders = self.sample(FOLDERS[:7], self.randint(0, 2))
        entries += [
            {"type": "folder", "id": self.maybe(folder, 0.04)} for folder in folders
        ]
        organizations = ORGANIZATIONS[: self.randint(0, 2)]
        entries += [
            {"id": organization, "type": "organization"}
            for organization in organizations
        ]
        ancestors = [
            self.maybe({"resourceId": self.maybe(entry, 0.04), "etag": 1}, 0.04)
            for entry in entries
        ]
        invalid_bodies = [{"ancestor": []}, {"error": {"code": 403}}]
        body = self.choice([{"ancestor": ancestors}] * 9 + invalid_bodies)
        text = self.damaged(json.dumps(body, indent=self.choice([None, 2])))
        return {
            "response_id": response_id,
            "projectid": project,
            "fetched_at": self.time(),
            "body": text,
        }

    def folder(self, levels: list) -> dict:
        return {"folder_name": self.choice(NAMES), "folder_level": self.choice(levels)}

    def stored_row(self) -> dict:
        return {
            "projectid": self.choice([*PROJECTS[1:], "gone", "p1", "p1", "p1"]),
            "organization_name": self.choice(["", "", "Retail"]),
            "folder_structure": self.several(
                lambda: self.folder([None, 1, 1, 2, 3, 4, 5]), 4
            ),
            "create_user": self.choice(["a", "a", "b"]),
            "create_timestamp": self.choice(DAYS[:2]),
        }

    def saved_lookup(self) -> str | None:
        levels = [
            1,
            2,
            "2",
            "007",
            -1,
            "-1",
            1.0,
            2.5,
            " 3",
            "",
            "top",
            None,
            True,
            10**20,
        ]
        fields = {
            "project": self.maybe(self.choice(PROJECTS)),
            "organization": self.choice(NAMES),
            "folder_hierarchy": self.several(lambda: self.folder(levels), 3),
            "extra": {
                "tries": self.choice([1, 2.5]),
                "cached": True,
                "grid": [[1, None], [2]],
                "no": None,
            },
        }
        sampled_fields = dict(self.sample(list(fields.items()), self.randint(2, 4)))
        return self.damaged(
            json.dumps(sampled_fields, ensure_ascii=self.random() < 0.5)
        )

    def name_update(self, seq: int) -> dict:
        node_id = self.choice([*ORGANIZATIONS, *FOLDERS[:12]])
        return {
            "seq": seq,
            "level": self.randint(0, 5),
            "id": node_id,
            "name": self.choice(NAMES),
        }

    def resources(self) -> list[dict]:
        choices = (
            RESOURCE_KINDS,
            PROJECTS[:4],
            ["r1", "r2", ""],
            ["t1", "", ""],
            ["z1", "", ""],
        )
        resource_keys = {tuple(map(self.choice, choices)) for _ in range(110)}
        resource_keys |= {("project", project, "", "", "") for project in PROJECTS[1:]}
        return [
            dict(zip(RESOURCES.names, (*key, self.labels())))
            for key in sorted(resource_keys)
        ]

    def labels(self) -> list[tuple] | None:
        keys = self.sample(LABEL_KEYS, self.randint(0, 4))
        return self.maybe(
            [(key, self.maybe(self.choice(LABEL_VALUES))) for key in keys]
        )

    def request(self) -> dict:
        if self.random() < 0.03:
            return dict.fromkeys(SHEET_COLUMNS, self.choice([None, ""]))
        separator = self.choice([":"] * 12 + [" : ", "", "::"])
        return {
            "projectid": self.typed(PROJECTS[:5]),
            "resource": self.typed(
                [*RESOURCE_TYPES, *RESOURCE_TYPES, "Project", "BIGQUERY", "queue"]
            ),
            "resourceid": self.typed(["r1", "r2", "r3"]),
            "sub_resource": self.typed(["", "", "table", "view", "Table", "_NULL_"]),
            "sub_resource_id": self.typed(["t1", "t1", ""]),
            "zone": self.typed(["z1", "z1", ""]),
            "label": self.typed(
                [self.choice(LABEL_KEYS) + separator + self.choice(LABEL_VALUES)]
            ),
        }

    def upload(self, upload_id: int) -> dict:
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=self.choice(["\n", "\r\n"]), quoting=quoting
        )
        for _ in range(self.randint(0, 30)):
            request = self.request()
            cells = [request[column] or "" for column in LEGACY_SHEET_COLUMNS] + [
                "note"
            ]
            cells[0] = self.choice([cells[0]] * 9 + ["#p1"])
            writer.writerow(cells[: self.choice([5, 5, 5, 5, 6, 4, 1, 0])])
        return {
            "upload_id": upload_id,
            "header_flag": self.choice([None, "", "Y", " yes", "　y", "N", "no"]),
            "csv_text": self.maybe(buffer.getvalue().rstrip(self.choice(["", "\r\n"]))),
        }

    def score(self, seq: int) -> dict:
        member = self.choice(
            [None, "", "é", *(f"m{n}" for n in range(self.choice([3, 60])))]
        )
        model = self.choice(MODELS)
        value = self.choice(SCORES)
        return {"seq": seq, "id_no": member, "modelcode": model, "r_bb": value}

    def cells(self) -> list[dict]:
        cells = [(b"\xff", b"profile", b"category", b"\x00\xfe")]
        cells.append((b"m1", b"offers", b"channel", b"{}"))
        cells.append((b"m0", b"offers", b"category", b'{"a":"\xff"}'))
        for member in ["", "é", "left", *(f"m{n}" for n in range(1, 45))]:
            num_pairs = self.randint(0, 5)
            pairs = [
                (self.choice(MODELS[1:]), self.choice(SCORES)) for _ in range(num_pairs)
            ]
            text = (
                "{"
                + ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in pairs)
                + "}"
            )
            value = self.damaged(text) or ""
            cells.append((member.encode(), b"offers", b"category", value.encode()))
        return [dict(zip(CELLS.names, cell)) for cell in cells]
