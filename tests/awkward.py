"""Generate a small synthetic dataset with dense edge case coverage.

The data is skewed: one product accounts for a third of the history, and a third of the products share one embedding.
It also includes fractional sales, values on range and bin boundaries, duplicates, nulls and ties.
"""

import random
from datetime import datetime, timedelta, timezone

from tests.support import (
    embedding,
    make_product_row,
    vector,
    make_week_row,
    write_tables,
)

SHARED_EMBEDDING = embedding(1, 2, 3)

# Deliberately malformed embedding strings.
INVALID_EMBEDDINGS = [
    None,
    "",
    "[]",
    "no photo",
    "[1, 2]",
    SHARED_EMBEDDING[:-1],
    SHARED_EMBEDDING + " x",
    SHARED_EMBEDDING.replace("1.0", "nan"),
    SHARED_EMBEDDING.replace("1.0", "null"),
    SHARED_EMBEDDING.replace("1.0", "1e999"),
    SHARED_EMBEDDING.replace("1.0", "01"),
    SHARED_EMBEDDING.replace("1.0", '"1"'),
]

ATTRIBUTE_CHOICES = {
    "fabric": [None, "", "MISSING", "wool", "Wool", 'a;"b"'],
    "length_type": [None, None, "", "long"],
    "silhouette_type": [None, "slim", "évasé", "évasé"],
    "print_type": [None, "dots"],
    "color_name": [None, "UNKNOWN", "", "red", " red", "Red", "ｒed", "\U0001f534"],
    "color_rgb": [
        None,
        "",
        "1,2",
        "10,20,30",
        " 1, 2.5 ,3",
        "4,5,6,x",
        "#ffffff",
        "1,x,3",
        "1e1,2,3",
        "200,0,9",
    ],
    "phase_in": [
        None,
        "",
        "soon",
        "2020-12-21",
        "2021-02-30",
        "2022-06-01 00:00:00",
        "2022-6-1",
        "2022-11-14",
    ],
    "life_cycle_length": [None, -2, 0, 1, 4, 5, 12, 30, 31, 2**31 - 1],
    "num_stores": [None, -1, 0, 70, 80, 99, 100, 100, 100, 120, 130, 1100, 2**31 - 1],
    "num_sizes": [None, -1, 0, 1, 9, 10, 11],
    "price": [None, -5.0, 0.0, 7.0, 8.0, 10.0, 10.0, 10.0, 12.0, 13.0, 1e9],
    "has_plus_sizes": [True, False],
}

# Seasons per family: a regular seller, one with a gap, an inactive one, and a name that differs only in case.
FAMILY_SEASONS = {
    "Tees": [83, 85, 86, 87, 88, 89],
    "Coats": [86, 89],
    "Scarves": [87],
    "tees": [88, 89],
}


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    history = _generate_history(rng)
    catalogue = _generate_catalogue(rng)
    return write_tables(
        output_dir,
        weekly_history=history,
        new_products=catalogue,
        weekly_scores=_generate_scores(rng, catalogue),
        weekly_feed=_generate_feed(rng, history, catalogue),
        style_anchors=[
            {"anchor_id": anchor_id, "anchor_vector": vector(*values)}
            for anchor_id, values in (
                (9, (1, 2, 2)),
                (4, (1, 2, 4)),
                (0, (-2, 0, 1)),
                (2, (2, -2)),
                (2**40, (99, 99)),
            )
        ],
    )


def _random_embedding(rng):
    unique = embedding(*(round(rng.gauss(0, 2), 2) for _ in range(5)))
    variants = [
        " " + SHARED_EMBEDDING.replace("2.0", "20E-1").replace(", ", ",\t"),
        embedding(2, 4, 6),
        embedding(),
    ]
    return rng.choice(
        [
            SHARED_EMBEDDING,
            SHARED_EMBEDDING,
            unique,
            unique,
            rng.choice(INVALID_EMBEDDINGS),
            rng.choice(variants),
        ]
    )


def _random_attributes(rng):
    return {
        "image_embedding": _random_embedding(rng),
        **{name: rng.choice(values) for name, values in ATTRIBUTE_CHOICES.items()},
    }


def _random_units(rng):
    return rng.choice([-3.0, 0.0, 5.0, rng.randrange(4000) / 8])


def _generate_history(rng):
    rows = []
    for product_id in [-1, 2**62, *range(1, 70)]:
        family = rng.choice(["Tees", *FAMILY_SEASONS])
        for season in rng.choices(FAMILY_SEASONS[family], k=rng.choice([1, 1, 2])):
            attributes = {
                **_random_attributes(rng),
                "family": family,
                "id_season": season,
            }
            attributes["neck_lapel_type"] = (
                rng.choice([None, "crew"]) if family == "Tees" else None
            )
            for week_offset in sorted(rng.sample(range(44, 78), rng.randint(1, 9))):
                overrides = rng.choice(
                    [
                        {},
                        {},
                        {},
                        {"price": 8.0},
                        {"image_embedding": _random_embedding(rng)},
                        {"fabric": None},
                    ]
                )
                sales = 0.0 if product_id % 9 == 0 else _random_units(rng)
                year = 1977 + season // 2 + week_offset // 53
                rows.append(
                    make_week_row(
                        product_id,
                        week_offset % 53 + 1,
                        sales,
                        iso_year=year,
                        **{**attributes, **overrides},
                    )
                )
    rows += [
        make_week_row(500, week, 4.0, family="Tees" if week < 4 else "Never early")
        for week in range(1, 6)
    ]
    rows += [
        {**row, "weekly_sales": _random_units(rng)} for row in rng.sample(rows, 20)
    ] + rng.sample(rows, 20)
    rows += [{**row, "id": 777} for row in rng.choices(rows[:-45], k=len(rows) // 2)]
    rng.shuffle(rows)
    return rows


def _generate_catalogue(rng):
    rows = [
        make_product_row(
            product_id,
            id_season=rng.choice([90, 91]),
            family=rng.choice([*FAMILY_SEASONS, "Hats"]),
            **_random_attributes(rng),
        )
        for product_id in [1, 2, 777, *range(1000, 1045)]
    ]
    rows[-1].update(
        color_name="teal",
        fabric="hemp",
        price=2e9,
        num_sizes=-7,
        image_embedding=embedding(90, 90),
    )
    return rows + [rows[3]] * 24 + rng.sample(rows, 5)


def _generate_scores(rng, catalogue):
    rows = []
    for product_id in [5000, *sorted({row["id"] for row in catalogue})[2:]]:
        base_score = rng.choice([-2.0, 0.0, 0.01, 0.25, 0.25, 30.0])
        for week in rng.sample(range(0, 33), rng.choice([1, 3, 6, 20])):
            typical_scores = [base_score * rng.choice([-0.5, 1, 2]), base_score, None]
            member_scores = rng.choice(
                [
                    typical_scores,
                    typical_scores,
                    typical_scores,
                    [base_score],
                    None,
                    [],
                    [None],
                ]
            )
            rows.append(
                {
                    "id": product_id,
                    "weeks_since_launch": week,
                    "member_scores": member_scores,
                }
            )
    rows.append({"id": 2, "weeks_since_launch": 1, "member_scores": [2.5 / 1.09]})
    return rows + rng.sample(rows, 30) + [rows[-1]] * 150


def _generate_feed(rng, history, catalogue):
    start = datetime(2022, 7, 1, tzinfo=timezone.utc)
    future_rows = [
        make_week_row(row["id"], 50, 0.0, id_season=row["id_season"])
        for row in catalogue[:12]
    ]
    future_rows = [
        {**row, "iso_year": 2022 + n // 53, "num_week_iso": n % 53 + 1}
        for row in future_rows
        for n in range(48, 57)
    ]
    week_rows = rng.sample(history, 30) + future_rows
    rows = []
    for report_id in rng.sample(range(1000), 300):
        report = {
            **rng.choice(week_rows),
            "report_id": report_id,
            "weekly_sales": _random_units(rng),
        }
        report.update(
            family=rng.choice(["Tees", "Coats", f"Typo {report_id}"]),
            weekly_demand=rng.random() - 0.1,
        )
        invalid_fields = rng.choice(
            [
                *[{}] * 20,
                {"num_week_iso": 0},
                {"num_week_iso": 54},
                {"id": None},
                {"family": None},
            ]
        )
        rows.append(
            {
                **report,
                "reported_at": start + timedelta(days=rng.randrange(3)),
                **invalid_fields,
            }
        )
    rows += rng.sample(rows, 40) + [rows[0]] * 150
    rng.shuffle(rows)
    return rows
