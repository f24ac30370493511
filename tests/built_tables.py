"""Generate small versions of all input tables, covering edge cases. All texts, chat turns and responses are synthetic.

Each table has enough signal to train a model, and a hot key or duplicate group covering about a third of its rows.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from itertools import product

from tests.support import write_inputs
from tidewell.sources.tables import ENERGY_MEASURES, SHEET_COLUMNS

NAN = float("nan")
START = datetime(2025, 3, 29)

TOPIC_WORDS = {
    name: [f"{name}{a}{b}" for a, b in product("aei", "lmn")]
    for name in ["zo", "ku", "vi", "pa"]
}
FILLER_WORDS = [f"{a}{b}r" for a, b in product("bdfgh", "aeiou")]
EMOTION_LABELS = {
    "zo": [" JOY\t", "joy", "Joy", None, "Huh"],
    "ku": ["Woe", "meh ", "Woe", "", "Zzz"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 34 !?",
    "The THE the x",
    "🙂 naïve_1 ٣² @who #tag http://x.io",
    "unseen " * 700,
]

MESSAGES = [
    None,
    "",
    "[Inn](hotel_name) or [a[7](hotel_name) [x]()",
    "[01](offer_index)[1](offer_index)",
    "/",
    "/go{",
]
MESSAGES += [
    '/go{"offer_index": 1, "offer_index": "0", "room_id": "\\u00e9", "x": null}',
    '/go{"hotel_name": "7"} x',
]
SLOT_VALUES = {
    "people": [None, "2", " +03 ", "0", "-1", "1.0", "٣", "2\n", "9" * 30],
    "rooms": [None, "1", "3", "10", "", "9" * 29],
    "place": [None, "", " ", "Bree", " BREE\t"],
    "depart_date": ["2025-13-45", "2025-1-01", "2025-01-01\n"],
    "hotel_name": [None, "INN", "7"],
    "flight_index": [None, "0", "1", "01", "2"],
}
ACTIONS = [
    "reset_slots",
    "stay_form",
    "short_form",
    "search_hotels",
    "search_flights",
    "plan_trip",
]
INTENTS = ["hotel_info", "book_room", "book_flight", "show_stops"]
DIALOGUE_FLOWS = {
    ("form", "stay_form"): [("slot", "place"), ("slot", "people"), ("slot", "rooms")],
    ("form", "short_form"): [("slot", "rooms")],
    ("rule", "info"): [("user", "hotel_info"), ("action", "plan_trip")],
}

HOTELS = [
    {"property": {"name": "Inn"}},
    {
        "hotel_id": 7,
        "property": {
            "name": "Inn - Old",
            "priceBreakdown": {"grossPrice": {"value": 80.0}},
        },
    },
]
LEGS = [
    {"departureAirport": {"name": a}, "arrivalAirport": {"name": b}}
    for a, b in ["AB", "BB", "Ba"]
]
OFFERS = [
    {},
    {"segments": [{}, {"legs": LEGS}], "priceBreakdown": {"total": {"units": 10}}},
]
API_RESPONSES = {
    "hotels": [None, {}, {"hotels": HOTELS}, {"hotels": HOTELS * 2}],
    "flights": [None, {}, {"flightOffers": OFFERS}, {"flightOffers": OFFERS * 2}],
    "places": [None, [], [{"id": "A"}], [{"dest_id": "1"}], [{"dest_id": "2"}]],
}
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    '[{"data": {}}]',
    "<html>",
    '{"data": {}',
    '{"data": {}}}',
    '{"data": {}} x',
]
MALFORMED_BODIES += [
    '{"data": {}}{"data": {}}',
    '{"data": {}},{"data": {}}',
    '{"data": {}}]',
    "{'data': {}}",
]
EDGE_CASE_DOCUMENTS = [
    {},
    {"data": {}},
    {"data": "sorry"},
    {
        "data": {
            "hotels": [
                None,
                {},
                {
                    "accessibilityLabel": "a\nb\nAmatEUR\n\nkept",
                    "property": {"name": "- x"},
                },
            ]
            * 4
        }
    },
    {
        "block": [],
        "data": {
            "block": [{"block_text": {"policies": [{"content": "x"}]}}],
            "rooms": {"9": {}, "1": {}},
        },
    },
    {
        "data": {
            "block": [None, *({"room_id": room} for room in (2, 1, 2, 3))],
            "rooms": {"2": None, "1": {}},
        }
    },
    {
        "data": {
            "popular_landmarks": [],
            "closest_landmarks": [
                None,
                *({"distance": km} for km in (1.005, 2.675, 3)),
            ],
        }
    },
    {
        "data": {
            "flightOffers": [
                {},
                None,
                {
                    "segments": [
                        {"totalTime": 9000, "legs": [{}, None]},
                        {"legs": []},
                        None,
                    ]
                },
            ]
        }
    },
]


def load_readings(draw):
    """Generate zones on both sides of each series length threshold, including skewed, constant and trailing-zero zones."""
    weeks_by_zone = {
        1: 230,
        2: 220,
        3: 200,
        4: 199,
        5: 104,
        6: 103,
        7: 65,
        8: 64,
        9: 42,
        10: 41,
        11: 30,
        12: 29,
        -1: 210,
    }
    for zone, n_weeks in weeks_by_zone.items():
        for week in range(n_weeks):
            day = date(2019, 12, 29) + timedelta(
                weeks=week + 3 * (zone == 2 and week > 5)
            )
            for _ in range(4 if zone == 1 else 1):
                load = 100 + 30 * math.sin(week * 2 * math.pi / 52) + draw.gauss(0, 3)
                load = 7.0 if zone == -1 else 0.0 if zone == 7 and week > 60 else load
                yield zone, f"{day.year}-{day.month}-{day.day} 2:30:0", load, day + timedelta(
                    draw.choice([1, 1, 90])
                )
    timestamps = [
        None,
        "",
        "2020-02-30 01:00:00",
        "2020-03-01T01:00:00",
        "2020-03-03 01:00:00",
        "2020-03-03 01:00:00",
    ]
    for timestamp, load in product(timestamps, [None, NAN, 0.0]):
        yield 1, timestamp, load, date(2020, 4, 1)
    yield 99, "2020-03-03 01:00:00", NAN, date(2020, 4, 1)


def energy_tables(draw):
    """Generate data from six energy profiles, with high emissions if coal-heavy; a third of countries have no metrics."""
    profiles = [
        {name: draw.choice([0, 5, 50]) for name in ENERGY_MEASURES} for _ in range(6)
    ]
    countries = ["World", "Asia", "Àrda, Rep. of", *(f"Land {i}" for i in range(15))]
    panel, sheet = [
        {"country": None, "year": 2010},
        {"country": "World"},
        {"country": "world", "year": 2010},
    ], [{}]
    for i, country in enumerate(countries):
        factors = dict.fromkeys(SHEET_COLUMNS)
        for year in [1989, 1990, 2005, *range(2000, 2024)]:
            profile_id = draw.randrange(6)
            metrics = {
                name: value + draw.random()
                for name, value in profiles[profile_id].items()
            }
            metrics |= {
                "coal_elec_per_capita": 10 * profile_id + draw.gauss(0, 4),
                "oil_elec_per_capita": 0.0,
                "gdp": NAN,
            }
            panel.append(
                {"country": country, "year": year} | (metrics if i < 12 else {})
            )
            if i < 12 and 1990 <= year <= 2022:
                factors[SHEET_COLUMNS[year - 1990]] = (
                    3.0 if (profile_id > 2) != (draw.random() < 0.05) else 2.322
                )
        sheet += [{"country": country} | factors, {"country": country, "v20": 9.0}]
    return {
        "energy_panel": [
            row | {"row_id": 3 * i}
            for i, row in enumerate(draw.sample(panel, len(panel)))
        ],
        "emission_factors": [row | {"sheet_row": i} for i, row in enumerate(sheet)],
    }


def film_cast(draw):
    """Generate credits with one large cast, three communities, a hub, a chain, isolated components and invalid rows."""
    communities = [range(start, start + 15) for start in (100, 200, 300)]
    casts = [
        range(-5, 55),
        *(
            draw.sample(community, 6) + [1] * (n == 0)
            for community in communities
            for n in range(6)
        ),
    ]
    casts += [(54, 400), (400, 401), (401, 402), (500, 501), (600,), (2, 3, 4), (2, 3)]
    name_variants = ["Ana", "ana", None]
    rows = [
        (actor, draw.choice(name_variants), film, "Other")
        for film, cast in enumerate(casts)
        for actor in cast
    ]
    seed_rows = [
        (actor, "Bo", 900, "Seed")
        for actor in [1, 2, 3, 4, 500, 501, 600, *communities[0], *communities[1]]
    ]
    return (
        rows
        + rows[::7]
        + seed_rows
        + [(None, "Cy", 0, "Seed"), (7, "Cy", None, "Seed"), (300, "Cy", 901, "seed")]
    )


def word_tables(draw):
    words = [
        *FILLER_WORDS,
        *(word for topic_words in TOPIC_WORDS.values() for word in topic_words),
    ]
    subwords = [
        *TOPIC_WORDS,
        *FILLER_WORDS[:9],
        *"abdfgh.,",
        *(f"##{letter}" for letter in "aeilmnr"),
    ]
    lookups = [
        *(("stop", word) for word in ["the", "of"]),
        *(("lemma", f"{word}s", word) for word in words),
        *(
            ("emotion", name, None, score)
            for name, score in [("Joy", 1.0), ("Woe", 0.0), ("Meh", 0.5), ("Huh", None)]
        ),
        *(
            ("piece", subword, None, None, 200 + i)
            for i, subword in enumerate(subwords)
        ),
        *[
            ("lemma", "the", "a"),
            ("lemma", "bar"),
            ("piece", "x"),
            ("banned", "BAR"),
            ("cohort_film", "Seed"),
        ],
        *(("map_country", name) for name in ["Asia", "asia", "Land 14", "Atlantis"]),
    ]
    vectors = [
        (word, "word", [draw.gauss(0, 1) for _ in range(4)] + [3.0])
        for word in [*FILLER_WORDS[3:], "x"]
    ]
    for topic_dim, (name, topic_words) in enumerate(TOPIC_WORDS.items()):
        for token, kind in [
            *product(topic_words[1:], ["word"]),
            *product([f"<{name}", f"{name}a"], ["gram"]),
        ]:
            vectors.append(
                (
                    token,
                    kind,
                    [draw.gauss(4 * (dim == topic_dim), 0.3) for dim in range(5)],
                )
            )
    return {"lookups": lookups, "word_vectors": vectors}


def text_tables(draw):
    """Generate posts, products and papers with label-correlated words, including duplicates and edge-case texts."""

    def generate_text(i, topic):
        if i < len(EDGE_CASE_TEXTS) or i % 3 == 0:
            return (
                EDGE_CASE_TEXTS[i]
                if i < len(EDGE_CASE_TEXTS)
                else f"The {topic}am {topic}ens"
            )
        words = [
            *draw.choices(TOPIC_WORDS[topic], k=5),
            *draw.choices([*FILLER_WORDS, "the", "Of", "7"], k=5),
        ]
        return " ".join(
            word + draw.choice(["", "", "", "s", ","])
            for word in draw.sample(words, len(words))
        )

    posts, products, papers = [], [], []
    for i in range(300):
        sentiment, topic = draw.choice(["zo", "ku"]), draw.choice(["zo", *TOPIC_WORDS])
        emotion = draw.choice(EMOTION_LABELS[sentiment])
        posts.append((5 * i, generate_text(i, sentiment), emotion))
        products.append(
            (-i, None if i % 10 == 4 else topic.title(), generate_text(i, topic))
        )
    for i in range(60):
        topic = TOPIC_WORDS[draw.choice([*TOPIC_WORDS])]
        phrases = [
            "-".join(draw.sample(topic, 2)).title(),
            " ".join(draw.sample(topic, 3)) + "s",
        ]
        prefix = " ".join(draw.choices(FILLER_WORDS, k=8))
        suffix = " ".join(draw.sample(FILLER_WORDS, 5))
        body = " of ".join([prefix, *phrases, f"x h2o. {suffix}"])
        title, abstract = (
            (EDGE_CASE_TEXTS[i],) * 2
            if i < 5
            else (draw.choice([None, "The bar"]), body)
        )
        keyphrases = draw.choice(
            [[*phrases, None, phrases[0], "absent words"]] * 6 + [None, []]
        )
        suggested_phrases = draw.choice(
            [None, "", f" {phrases[0].lower()} ,,{phrases[0]}"]
        )
        papers.append(
            (
                i,
                "train" if i % 3 else "test",
                title,
                abstract,
                keyphrases,
                list("PPPP"),
                suggested_phrases,
            )
        )
    return {"social_posts": posts, "product_texts": products, "abstracts": papers}


def dialogue_events(draw):
    """Generate dense events with tied timestamps, exact one-hour gaps and one-day delays, early arrivals and duplicates."""
    events, ts = [], START
    for event_id in draw.sample(range(5000), 1500):
        ts += timedelta(minutes=draw.choice([0, 0, 0, 0, 1, 10, 30, 60]))
        slot = draw.choice([*SLOT_VALUES, "people", "rooms"])
        intent = draw.choice(INTENTS)
        text = draw.choice(MESSAGES)
        slot_update = "slot", slot, draw.choice(SLOT_VALUES[slot])
        message = (
            "user",
            intent,
            (
                text
                if text is None or text.startswith("/")
                else f"{intent.upper()} {text}"
            ),
        )
        payload = draw.choice(
            [slot_update, slot_update, ("action", draw.choice(ACTIONS)), message]
        )
        delay = timedelta(hours=draw.choice([0, 0, 0, 0, 0, 5, 24, 25, -30]))
        events += [
            (event_id, draw.choice([1, 1, 1, 2]), ts, ts + delay, *payload)
        ] * draw.choice([1, 1, 2])
    return sorted(
        [*events, (-1, 3, START, START, "user", "fallback", "")],
        key=lambda event: event[3],
    )


def assistant_tables(draw):
    events = dialogue_events(draw)
    calls = [
        (event[0], kind)
        for event in events
        if event[4] == "action"
        for kind in API_RESPONSES
    ]
    payloads = [
        (event_id, kind, json.dumps({"data": draw.choice(API_RESPONSES[kind])}))
        for event_id, kind in calls
    ]
    kinds = [*API_RESPONSES, "details", "rooms", "landmarks", "weather"]
    payloads += product(
        [-1], kinds, [*MALFORMED_BODIES, *map(json.dumps, EDGE_CASE_DOCUMENTS)]
    )
    responses = [
        (
            i,
            1,
            event_id,
            kind,
            draw.choice([None, " bree", ""]),
            START + timedelta(draw.randrange(9)),
            body,
        )
        for i, (event_id, kind, body) in enumerate(payloads)
    ]
    turns = [
        event[4:6]
        for event in sorted(set(events), key=lambda e: (e[1], e[2], e[0]))
        if event[4] != "slot"
    ]
    flows = DIALOGUE_FLOWS | {
        ("story", f"story {start}"): turns[start : start + 9]
        for start in range(0, 600, 20)
    }
    training_rows = [
        (*flow_key, i, *step)
        for flow_key, steps in flows.items()
        for i, step in enumerate(steps, 1)
    ]
    return {
        "dialogue_events": events,
        "api_responses": responses + responses[::2],
        "bot_training": training_rows,
    }


def build_tables(output_dir):
    """Write all tables to ``output_dir`` and return its path."""
    tables = {
        "load_readings": load_readings(random.Random(1)),
        "film_cast": film_cast(random.Random(1)),
    }
    for build in (energy_tables, word_tables, text_tables, assistant_tables):
        tables |= build(random.Random(1))
    return write_inputs(output_dir, **tables)
