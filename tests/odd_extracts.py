"""Edge-case source extracts generated from a fixed seed. All corrupted text is synthetic.

The data is skewed: one prospect has a third of the touches, with sequence numbers spanning the
32-bit range.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from journeykit.sources.schemas import LEAD_FILE_HEADERS
from tests.builders import campaign, enrolled, make_lead, make_rule, spend, make_touch

KIOSK = "kiosk"
EDGE_CASE_IDS = ["", " p1", "P1", 'a,"b"\nc', "NA", "प्रिया", "\N{OTTER}"]
PROSPECTS = [f"p{n}" for n in range(260)] + EDGE_CASE_IDS
SOURCES = [
    "search",
    " SEARCH",
    "\tsocial\xa0",
    "Mail",
    "ÉCOLE",
    "école",
    "radio",
    "new",
    "",
    "tv",
]
TAGS = ["c0", "c1", "c2", " c3\t", "C1", "c9", "lost", "(none)", "(unmapped)", "", "  "]
TEXTS = [
    "a",
    "A",
    " a",
    "",
    "nan",
    "Select",
    "Select ",
    'x, "y"',
    "l1\nl2",
    "cr\r\nlf",
    "\\",
    "#z",
]
INVALID_DATES = [
    "2026-02-30",
    "2026-1-5",
    "",
    "2026-01-05\n",
    " 2026-01-05",
    "2025-12-31",
    "1899-01-01",
]


def make_edge_case_extracts(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def random_date() -> str:
        if rng.random() < 0.06:
            return rng.choice(INVALID_DATES)
        return str(
            date(2026, 1, 1)
            + timedelta(rng.choice([*range(12), 58, 59, 120, 179, 364]))
        )

    def random_amount() -> str:
        return rng.choice(
            ["0", "-250", "0.01", "14250", "14350", "100.05", "9999999.99", "33.33"]
        )

    def random_tags() -> dict:
        return {"source": rng.choice(SOURCES), "utm_campaign": rng.choice(TAGS)}

    def make_crm_record(prospect_id: str) -> dict:
        common_fields = {
            "created": random_date(),
            "lead_number": rng.randrange(3),
            **random_tags(),
        }
        if rng.random() < 0.35:
            return enrolled(
                prospect_id, random_amount(), random_date(), **common_fields
            )
        unexpected_fields = (
            {"enrollment_date": random_date()} if rng.random() < 0.1 else {}
        )
        return make_lead(
            prospect_id,
            stage=rng.choice([0, 6, 5, *[1, 2, 3, 4] * 5]),
            **common_fields,
            **unexpected_fields,
        )

    def make_profile(prospect_id: str) -> dict:
        text_columns = (
            "lead_origin",
            "last_activity",
            "specialization",
            "current_occupation",
            "city",
        )
        return {
            "prospect_id": prospect_id,
            "lead_number": rng.randrange(3),
            "lead_source": rng.choice([*SOURCES, "Unknown"]),
            "converted": rng.choice([0, 0, 1, 1, 2]),
            "total_visits": rng.choice([0, 1, 2, 3, 10**9]),
            "total_time_spent_on_website": rng.choice(
                [0, 0, 600, -5, rng.randrange(2000)]
            ),
            "page_views_per_visit": rng.choice(
                [math.nan, math.inf, 0, 1.5, 1e-7, rng.random()]
            ),
            **{name: rng.choice(TEXTS) for name in text_columns},
        }

    def make_campaign_plan(campaign_id: str) -> dict:
        rates = [0.0, -1.0, math.nan, math.inf, 0.02, 0.5, 12.5, 40.0]
        return {
            "campaign_id": campaign_id,
            "start_offset_days": rng.choice([0, 0, 3, 100, -1]),
            "end_offset_days": rng.choice([None, 2, 60, 364, 2**31 - 1]),
            **{name: rng.choice(rates) for name in ("cpc_inr", "ctr", "ident_rate")},
        }

    def corrupt_records(
        rows: list[dict], intact_rows: list[dict] = (), add_duplicates: bool = True
    ) -> list[dict]:
        """Inject nulls, assign out-of-order record numbers, and optionally add duplicates."""
        rows_with_nulls = [
            {k: None if rng.random() < 0.03 else v for k, v in row.items()}
            for row in rows
        ]
        rng.shuffle(rows_with_nulls)
        start = datetime(2026, 1, 1)
        records = [
            {
                **row,
                "record_no": 3 * n - 5,
                "received_at": start + timedelta(rng.uniform(0, 200)),
            }
            for n, row in enumerate([*intact_rows, *rows_with_nulls])
        ]
        records += rng.choices(records, k=len(records) // 10) if add_duplicates else []
        rng.shuffle(records)
        return records

    sparse_seq_numbers = [
        -(2**31),
        2**31 - 1,
        -1,
        0,
        1,
        4095,
        4096,
        *rng.sample(range(60_000), 420),
    ]
    touch_keys = [
        (rng.choice([*PROSPECTS, "stranger"]), rng.randint(1, 7)) for _ in range(800)
    ]
    touch_keys += [(KIOSK, seq) for seq in sparse_seq_numbers]
    length_boundary_touches = [
        make_touch(f"len{n}", seq, **random_tags())
        for n in (99, 100)
        for seq in range(n)
    ]
    platforms = ["Search", "Search", "Social", "Mail", "Video", "search", "Nowhere"]
    campaign_ids = [f"c{n}" for n in range(12)] + ["(none)", " c3"]

    return {
        "crm_leads": corrupt_records(
            [
                make_crm_record(p)
                for p in PROSPECTS + rng.choices(PROSPECTS, k=60) + ["p5"] * 40
            ],
            intact_rows=[
                enrolled(KIOSK, "12345.67"),
                enrolled("len99"),
                make_lead("len100"),
            ],
        ),
        "lead_profiles": corrupt_records(
            [make_profile(p) for p in rng.choices([*PROSPECTS, "stranger"], k=500)]
        ),
        "touchpoints": corrupt_records(
            [
                make_touch(*key, day=random_date(), **random_tags())
                for key in touch_keys
            ],
            intact_rows=length_boundary_touches,
        ),
        "ad_spend": corrupt_records(
            [
                spend(
                    name,
                    random_amount(),
                    random_date(),
                    rng.choice([0, 9, 500, 500]),
                    rng.randint(-1, 12),
                )
                for name in rng.choices([*campaign_ids, "lost", "(unmapped)"], k=400)
            ]
        ),
        "campaign_master": corrupt_records(
            [
                campaign(
                    name, rng.choice(platforms), start_date=random_date(), end_date=end
                )
                for name in campaign_ids * 2
                for end in [rng.choice([None, "9999-12-31", random_date()])]
            ],
            intact_rows=[
                campaign("c0", start_date="2025-06-01", objective="o" * 31),
                campaign("c1", start_date="2026-01-04", end_date="2026-01-08"),
                campaign(
                    "c2", "Social", start_date="2026-01-02", end_date="9999-12-31"
                ),
                campaign("c4", "Video", start_date="2026-01-02"),
                campaign("c9", "Nowhere"),
            ],
        ),
        "campaign_plans": corrupt_records(
            [make_campaign_plan(name) for name in campaign_ids * 2],
            add_duplicates=False,
        ),
        "stored_campaigns": [
            dict(
                campaign_key=key,
                campaign_id=name,
                campaign_name=title,
                channel_name=channel,
            )
            for key, name, title, channel in [
                (-3, "c1", "An old name", "Search"),
                (40, "retired", "Gone", "Print"),
                (7, "(unmapped)", "Unmapped / missing campaign", "Other"),
            ]
        ],
        "channel_map": [
            make_rule("Search", "Search", utm_medium="cpc"),
            make_rule("search ", "Social"),
            make_rule("SOCIAL", "Social", "Earned", 0),
            make_rule("mail", "Mail", 'Owned, "direct"', 0),
            make_rule("École", "Écoles\net foires", "", 0),
            make_rule("video", "Video"),
            make_rule("radio", "Radio", paid=2),
            make_rule("tv", None),
            make_rule("\xa0", "Blank"),
            make_rule(None, "Nameless"),
        ],
        "commission_rates": [
            {"specialization": "a", "list_commission_inr": None},
            {"specialization": " A\xa0", "list_commission_inr": Decimal("14200")},
            {"specialization": "a", "list_commission_inr": Decimal("1")},
            {"specialization": None, "list_commission_inr": Decimal("2")},
        ],
        "lead_file_lines": _make_lead_file_lines(rng),
    }


def _make_lead_file_lines(rng: random.Random) -> list[dict]:
    columns = list(LEAD_FILE_HEADERS)
    headers = {
        "plain.csv": ",".join(columns),
        "quoted.csv": ",".join(f'"\xa0{name} "' for name in reversed(columns)),
        "twice.csv": ",".join([*columns[:10], "Converted", "Note"]),
        "lacking.csv": ",".join(["prospect id", *columns[1:4], *columns[5:], ""]),
        "broken.csv": ",".join(columns) + ',"open',
        "blank.csv": "",
        "headless.csv": None,
    }
    fields = [
        "7",
        "-7",
        "007",
        "1.5",
        "1.",
        "+1",
        " 1",
        "1e3",
        "2147483648",
        "9" * 20,
        "NA",
        "",
    ]
    fields += [
        '""',
        '"N/A"',
        '"8"',
        '"a,b"',
        '"say ""hi"""',
        " text ",
        "٣",
        "search",
    ] * 3
    fields += ['a"b', '"a"b', '"open']
    lines = []
    for file_name, header in headers.items():
        field_counts = rng.choices([12] * 12 + [0, 11, 13], k=40)
        texts = [
            header,
            *[",".join(rng.choices(fields, k=count)) for count in field_counts],
        ]
        lines += [
            {"file_name": file_name, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(texts, start=1)
            if text is not None
        ]
    rng.shuffle(lines)
    return lines
