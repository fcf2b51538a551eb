"""Generate random change logs with frequent data quality issues and key skew.

One hot key accounts for about a third of the records. All names, addresses and corrupt values
are synthetic test data.
"""

import json
import random
from datetime import timedelta

from tests.support.logs import START

PERSONS = ["", "é", "😀", "￮", *(f"P{i}" for i in range(16))]
ADDRESSES = ["", "P1", "😀", "￮", *(f"A{i}" for i in range(70))]
DOCUMENTS = [f"D{i}" for i in range(150)]
TEAMS = ["", *(f"T{i}" for i in range(6))]
MALFORMED_TOPICS = ["heartbeat", "REPLICATION-a-b", "a--c", ""]

_TEXTS = [
    "",
    " ",
    "Ann",
    "ann",
    "Zoë 😀",
    'a "b"\n\\c',
    "[1]",
    '{"Value": 1}',
    "漢字",
    "null",
]
_NAMES = [
    "shirtsize",
    "ShirtSize",
    "shirtnumber",
    "LICENCE",
    "joinedOn",
    "rating",
    "volunteer",
]
_EDGE_CASE_NAMES = ["email", "Email", " rating", "", "ÉÉN", None]
_NUMBERS = [
    "7",
    "-0",
    "007",
    "+7",
    " 7",
    "7\n",
    "2.50",
    "1e3",
    "3000000000",
    "9" * 20,
    "true",
    "٧",
]
_OPS = ["UPDATE"] * 8 + ["INSERT", "INITIAL", "DELETE", "COMMIT", "delete", None]
_CORRUPT = [
    b"",
    b"timeout",
    b"42",
    b'{"error":"none"}',
    b"\xff\xfe",
    b'{"Columns":{"a":',
    b"[{",
]
_SCOPES = ["acme-production", "acme-develop", "solo-production"]


def make_edge_case_logs(seed):
    """Generate records for all nine logs, keyed by log name."""
    return _LogGenerator(seed).logs()


class _LogGenerator(random.Random):
    def logs(self):
        return {
            "person_log": self.typed(150, PERSONS, "personid", self.person),
            "address_log": self.typed(300, ADDRESSES, "addressid", self.address),
            "person_address_log": self.typed(300, ADDRESSES, "addressid", self.link),
            "geocode_log": self.typed(150, ADDRESSES, "locationid", self.geocode),
            "attribute_log": self.typed(
                300, ADDRESSES + DOCUMENTS, "attr_name", self.attribute
            ),
            "preference_log": self.typed(60, PERSONS, "personid", self.attribute),
            "document_log": self.typed(700, DOCUMENTS, "documentid", self.document),
            "topic_records": self.topics(),
            "list_records": [
                record
                for topic in ("team_players", "team_staff", "team_suspended")
                for record in self.encoded(topic, 25, TEAMS, self.team_list)
            ],
        }

    def maybe(self, values):
        return None if self.random() < 0.1 else self.choice(values)

    def skewed(self, keys):
        return keys[-1] if self.random() < 1 / 3 else self.maybe(keys)

    def instant(self):
        # Generate many tied timestamps, with a third in the last week, which the upserts merge.
        week = min(self.randrange(38), 25)
        return START + timedelta(weeks=week, microseconds=self.randrange(3) * 700)

    def delivered(self, num_records, keys, make_fields):
        records = []
        for offset in self.sample(
            range(2**32 - num_records, 2**32 + num_records), num_records
        ):
            key, logged_at = self.skewed(keys), self.instant()
            position = {"log_offset": offset, "log_partition": self.choice([0, 1, 12])}
            records.append(
                {
                    **position,
                    "logged_at": logged_at,
                    "record_key": key,
                    **make_fields(key),
                }
            )
        records += self.choices(records, k=num_records // 10)
        self.shuffle(records)
        return records

    def primary_keys(self, name):
        return self.maybe([[name]] * 6 + [[], [name, "email"], ["email", name]])

    def typed(self, num_records, keys, primary_key, make_payload):
        payload_by_key = {}

        def make_fields(key):
            if self.random() < 0.06:
                return {"tombstone": True}
            header = {"tombstone": False, "op": self.choice(_OPS)}
            header["changed_at"] = self.maybe([self.instant()])
            header["primary_keys"] = self.primary_keys(primary_key)
            # About half of the writes for each key reuse the same payload.
            row = (
                payload_by_key.setdefault(key, make_payload())
                if self.random() < 0.5
                else make_payload()
            )
            return {**header, primary_key: key, **row}

        return self.delivered(num_records, keys, make_fields)

    def person(self):
        return {
            **{
                name: self.maybe(_TEXTS)
                for name in ("name", "gender", "email", "remarks")
            },
            "birth_date": self.maybe([self.instant() - timedelta(days=30_000)]),
            "login_count": self.maybe([0, -(2**31), 5]),
            "balance_cents": self.maybe([2**53 + 1, -7]),
            "height_m": self.maybe([2.0, 1.75, float("nan"), float("-inf")]),
            "active": self.maybe([True, False]),
        }

    def address(self):
        return {
            **{name: self.maybe(_TEXTS) for name in ("street", "city", "modified_by")},
            "house_number": self.maybe([1, 2]),
            "zipcode": self.skewed(_TEXTS),
            "latitude": self.choice([None] * 8 + [52.5]),
        }

    def link(self):
        return {
            "personid": self.skewed(["nobody", "p1", *PERSONS]),
            "address_type": self.maybe(["HOME", "WORK"]),
            "modified_by": self.maybe(_TEXTS),
        }

    def geocode(self):
        return {
            "zipcode": self.maybe(_TEXTS),
            "latitude": self.choice([None, 52.5]),
            "longitude": self.choice([None, 4.25]),
            "addressid": self.choice([None] * 5 + ["A1"]),
        }

    def attribute(self):
        return {
            "personid": self.skewed(PERSONS),
            "attr_name": self.choice(_NAMES * 2 + _EDGE_CASE_NAMES),
            "attr_type": self.maybe(["string", "integer"]),
            "attr_value": self.maybe(_NUMBERS + _TEXTS[:5]),
        }

    def document(self):
        owner_ids_by_type = {
            "PERSON": PERSONS[:6],
            "ADDRESS": ADDRESSES[:6],
            "DOCUMENT": DOCUMENTS[:40],
        }
        owner_type = self.maybe(
            ["person", *["PERSON", "ADDRESS"] * 3, *["DOCUMENT"] * 10]
        )
        return {
            "objecttype": owner_type,
            "objectid": self.skewed(owner_ids_by_type.get(owner_type, PERSONS)),
            "title": self.maybe(_TEXTS),
            "data": self.maybe([b"", b"\x00\xff" * 60]),
        }

    def encoded(self, topic, num_records, keys, make_payload):
        def make_value(key):
            if self.random() < 0.12:
                return self.choice([None] * 5 + _CORRUPT)
            json_options = {
                "indent": self.choice([None, 1]),
                "ensure_ascii": self.random() < 0.5,
            }
            return json.dumps(
                make_payload(key), sort_keys=self.random() < 0.5, **json_options
            ).encode()

        return self.delivered(
            num_records,
            keys,
            lambda key: {"topic": topic, "record_value": make_value(key)},
        )

    def envelope(self, primary_key, key, **values):
        type_tags = ["string"] * 5 + ["integer", "long", "date", "double"]
        columns = {
            name: {"Type": self.choice(type_tags), "Value": value}
            for name, value in {
                primary_key: self.choice([key] * 9 + ["x"]),
                **values,
            }.items()
            if self.random() < 0.9
        }
        header = {
            "Timestamp": self.maybe([-1, 1_704_067_200_123]),
            "Operation": self.choice(_OPS),
            "PrimaryKeys": self.primary_keys(primary_key),
            "Unknown": self.choice([None, {"Value": [1]}]),
        }
        non_null_fields = {
            name: value for name, value in header.items() if value is not None
        }
        return {**non_null_fields, "Columns": columns}

    def raw_person(self, key):
        typed_columns = (
            "birth_date",
            "login_count",
            "balance_cents",
            "height_m",
            "active",
        )
        typed_values = {
            name: self.maybe([*_NUMBERS, 5, 2**53 + 1, 2.0, False])
            for name in typed_columns
        }
        string_values = {
            name: self.maybe(_TEXTS) for name in ("name", "email", "Value", "a.b")
        }
        return self.envelope("personid", key, **typed_values, **string_values)

    def team(self, key, depth=3):
        team = self.envelope(
            "teamid", key, name=self.maybe(_TEXTS), venue=self.maybe([1])
        )
        if depth and self.random() < 0.7:
            team["SubMessage"] = {
                self.choice(["venue", "squads"]): self.team("V", depth - 1)
            }
        if depth and self.random() < 0.7:
            squads = [self.team("S", depth - 1) for _ in range(self.randrange(3))]
            team["SubMessages"] = {"squads": squads}
        return team

    def member(self, key):
        foreign_keys = {
            "teamid": self.skewed(TEAMS),
            "personid": self.maybe(PERSONS[:8]),
        }
        shirt_number = self.maybe([*_NUMBERS, 9])
        return self.envelope(
            "id",
            key,
            **foreign_keys,
            role=self.maybe(_TEXTS),
            shirt_number=shirt_number,
        )

    def team_list(self, key):
        return [self.member(key) for _ in range(self.randrange(7))]

    def topics(self):
        addresses = ADDRESSES[:20]
        table_specs = {
            "REPLICATION-{}-PERSON": (PERSONS, self.raw_person),
            "REPLICATION-{}-ADDRESS": (
                addresses,
                lambda key: self.envelope("addressid", key, **self.address()),
            ),
            "REPLICATION-{}-PERSONADDRESS": (
                addresses,
                lambda key: self.envelope("addressid", key, **self.link()),
            ),
            "REPLICATION-{}-league-TEAMMEMBER": (DOCUMENTS, self.member),
            "{}-TEAMVIEW": (TEAMS, self.team),
        }
        topics = {
            template.format(scope): spec
            for template, spec in table_specs.items()
            for scope in _SCOPES
        }
        for edge_case_topic in (
            *MALFORMED_TOPICS,
            "REPLICATION-a-b-old-PERSON",
            "01-2-3/%",
        ):
            topics[edge_case_topic] = (PERSONS, self.raw_person)
        return [
            record
            for topic, (keys, make_payload) in topics.items()
            for record in self.encoded(topic, 50, keys, make_payload)
        ]
