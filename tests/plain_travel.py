"""Plain Python versions of the response and dialogue rules, to check the distributed ones against."""

import json
import re
from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby
from types import SimpleNamespace

from tests.support import read_rows
from tidewell.operators.offers import DETAIL_FIELDS, ITEM_LIST_PATHS

PLACE_SLOTS = ("place", "origin", "destination")
TIME_FIELDS = [
    "checkin.fromTime",
    "checkin.untilTime",
    "checkout.fromTime",
    "checkout.untilTime",
]
ENTITY_PATTERN = re.compile(r"\[([^\[\]]*)\]\(([^()]*)\)")


def at(value, path):
    """Follow a dotted path through dicts and lists; anything missing gives None."""
    for step in path.split("."):
        if isinstance(value, list):
            value = {str(place): item for place, item in enumerate(value)}
        value = value.get(step) if isinstance(value, dict) else None
    return value


def items(value, path):
    found = at(value, path)
    return found if isinstance(found, list) else []


def extract_paths(value, *paths):
    return [at(value, path) for path in paths]


def parse_json_object(text, **options):
    try:
        return json.loads(text, **options) if text.lstrip().startswith("{") else None
    except (AttributeError, ValueError):
        return None


def parse_message(text):
    """Return the plain text, the payload intent and the (name, value) entities of a message."""
    if text is None:
        return None, None, []
    if not text.startswith("/"):
        return (
            ENTITY_PATTERN.sub(r"\1", text),
            None,
            [(name, value) for value, name in ENTITY_PATTERN.findall(text) if name],
        )
    intent, brace, rest = text[1:].partition("{")
    members = parse_json_object(brace + rest, object_pairs_hook=list) or []
    return (
        None,
        intent,
        [(name, value) for name, value in members if isinstance(value, str)],
    )


def validate_slot_value(name, text, people):
    """Return the validated value of a slot entry and the reason for rejecting it."""
    if text == "" and name in PLACE_SLOTS:
        return None, "empty"
    if (
        text is not None
        and name.endswith("_date")
        and not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
    ):
        return None, "bad_date"
    if text is None or name not in ("people", "rooms"):
        return text, None
    if not re.fullmatch("[+-]?[0-9]+", text.strip(" ")):
        return None, "not_integer"
    if int(text) < 1:
        return None, "not_positive"
    if name == "rooms" and people and int(text) > int(people):
        return None, "too_many_rooms"
    return str(int(text)), None


def get_first_error(otherwise, **problems):
    return next((name for name, applies in problems.items() if applies), otherwise)


def extract_non_null(value, path, field):
    return [
        at(item, field) for item in items(value, path) if at(item, field) is not None
    ]


def short_name(hotel):
    name = at(hotel, "property.name")
    return name and name.split("-")[0].strip(" ")


def extract_price(offer):
    units, nanos = extract_paths(at(offer, "priceBreakdown.total"), "units", "nanos")
    return None if units is None else units + Decimal(nanos or 0) / 10**9


def flatten_flight_leg(segment_index, part):
    ends = [
        f"{end}Airport.{name}"
        for end in ("departure", "arrival")
        for name in ("name", "cityName", "province")
    ]
    seconds = at(part, "totalTime")
    duration = (None, None) if seconds is None else divmod(seconds // 60, 60)
    return (
        "return" if segment_index else "outbound",
        *extract_paths(part, *ends, "departureTime", "arrivalTime"),
        *duration,
    )


class Replay:
    """The rows that each travel and assistant job should return; methods are named after the jobs."""

    def __init__(self, data_dir):
        def table(name, *key):
            rows = {
                tuple(row[column] for column in key): row
                for row in read_rows(f"{data_dir}/{name}.parquet")
            }
            return [SimpleNamespace(**rows[place]) for place in sorted(rows)]

        self.events = table("dialogue_events", "conversation_id", "ts", "event_id")
        self.responses = table("api_responses", "request_id")
        self.scripts = defaultdict(list)
        for step in table("bot_training", "kind", "title", "step"):
            self.scripts[step.kind, step.title].append((step.event_type, step.name))
        self.forms = {
            title: [slot for _, slot in steps]
            for (kind, title), steps in self.scripts.items()
            if kind == "form"
        }
        for response in self.responses:
            response.json = parse_json_object(response.body)
        for event in self.events:
            event.step = event.event_type, event.name

    def usable(self, kind):
        return [
            r
            for r in self.responses
            if r.kind == kind and at(r.json, "data") is not None
        ]

    def answers(self, kind, path):
        return {
            response.event_id: items(response.json, path)
            for response in self.usable(kind)
        }

    def conversations(self, punctual=False):
        events = [
            e
            for e in self.events
            if not punctual or e.received_at - e.ts <= timedelta(hours=24)
        ]
        return [
            list(group)
            for _, group in groupby(events, lambda event: event.conversation_id)
        ]

    def walk(self, events):
        """Yield each event with what its conversation remembers just after it."""
        memory = None
        for event in events:
            if memory is None or event.step == ("action", "reset_slots"):
                memory = SimpleNamespace(raw={}, valid={}, reason=None, actions=[])
            if event.event_type == "slot":
                memory.raw[event.name], people = event, memory.valid.get("people")
                memory.valid[event.name], memory.reason = validate_slot_value(
                    event.name, event.text, people
                )
            if event.event_type == "action":
                memory.actions.append(event)
            yield event, memory

    def all_steps(self):
        return (step for events in self.conversations() for step in self.walk(events))

    def responses_ingest(self):
        for r in self.responses:
            status = (
                "malformed"
                if r.json is None
                else "no_data" if r.json.get("data") is None else "ok"
            )
            count = (
                sum(len(items(r.json, path)) for path in ITEM_LIST_PATHS[r.kind])
                if r.kind in ITEM_LIST_PATHS
                else 1
            )
            yield r.request_id, r.kind, status, count if status == "ok" else None

    def hotel_listings(self):
        for response in self.usable("hotels"):
            for place, hotel in enumerate(items(response.json, "data.hotels")[:10]):
                label, facts, prices = extract_paths(
                    hotel, "accessibilityLabel", "property", "property.priceBreakdown"
                )
                lines = [
                    x
                    for x in (label or "").split("\n")[2:]
                    if not re.search("eur|recensioni|prezzo", x.lower())
                ]
                yield (
                    response.request_id,
                    place,
                    at(hotel, "hotel_id"),
                    short_name(hotel),
                    label and " ".join(lines),
                    *extract_paths(
                        facts,
                        *TIME_FIELDS,
                        "reviewScoreWord",
                        "reviewScore",
                        "reviewCount",
                    ),
                    *extract_paths(
                        prices,
                        "grossPrice.value",
                        "grossPrice.currency",
                        "strikethroughPrice.value",
                    ),
                    at(facts, "photoUrls.0"),
                )

    def hotel_details(self):
        for response in self.usable("details"):
            data, raw, block = extract_paths(response.json, "data", "rawData", "block")
            facilities = [
                extract_paths(x, "name", "icon")
                for x in items(data, "facilities_block.facilities")
            ]
            yield (
                response.request_id,
                *extract_paths(
                    data,
                    *DETAIL_FIELDS,
                    "product_price_breakdown.gross_amount_hotel_currency.amount_rounded",
                ),
                *extract_paths(
                    raw, *TIME_FIELDS, "reviewScore", "reviewScoreWord", "photoUrls"
                ),
                ", ".join(items(data, "spoken_languages")),
                ", ".join(f"{name or ''} ({icon or ''})" for name, icon in facilities),
                at(list((at(data, "rooms") or {}).values()), "0.description"),
                at(
                    at(data, "block") if block is None else block,
                    "0.block_text.policies.0.content",
                ),
            )

    def room_offers(self):
        for response in self.usable("rooms"):
            rooms = dict(at(response.json, "data.rooms") or {})
            for place, block in enumerate(items(response.json, "data.block")):
                if str(at(block, "room_id")) in rooms:
                    room = rooms.pop(str(block["room_id"]))
                    yield (
                        response.request_id,
                        block["room_id"],
                        place,
                        at(block, "name_without_policy"),
                        at(
                            block,
                            "product_price_breakdown.all_inclusive_amount_hotel_currency.amount_unrounded",
                        ),
                        extract_non_null(block, "block_text.policies", "content"),
                        at(room, "description"),
                        extract_non_null(room, "highlights", "translated_name"),
                        at(room, "photos.0.url_original"),
                    )

    def nearby_landmarks(self):
        for response in self.usable("landmarks"):
            source = (
                "popular"
                if items(response.json, "data.popular_landmarks")
                else "closest"
            )
            for place, sight in enumerate(
                items(response.json, f"data.{source}_landmarks")[:10]
            ):
                tag, distance, *votes = extract_paths(
                    sight, "tag", "distance", "average_out_of_10", "total_votes"
                )
                rounded = distance and float(
                    Decimal(str(distance)).quantize(Decimal("0.01"), ROUND_HALF_UP)
                )
                yield response.request_id, place, source, tag, rounded, *votes

    def segments(self):
        for response in self.usable("flights"):
            for number, offer in enumerate(items(response.json, "data.flightOffers")):
                for place, segment in enumerate(items(offer, "segments")):
                    yield (response.request_id, number, place), offer, segment, items(
                        segment, "legs"
                    )

    def flight_segments(self):
        for key, offer, segment, legs in self.segments():
            carrier = at(legs, "0.carriersData.0.name") if len(legs) == 1 else None
            currency = at(offer, "priceBreakdown.total.currencyCode")
            yield *key, *flatten_flight_leg(key[2], segment), (
                len(legs) - 1 if legs else None
            ), carrier, extract_price(offer), currency

    def flight_legs(self):
        for key, _, _, legs in self.segments():
            for place, leg in enumerate(legs if len(legs) > 1 else []):
                yield *key, place, *flatten_flight_leg(key[2], leg), at(
                    leg, "carriersData.0.name"
                )

    def airport_directed_degrees(self):
        flown = [leg for *_, legs in self.segments() for leg in legs]
        ends = (
            extract_paths(leg, "departureAirport.name", "arrivalAirport.name")
            for leg in flown
        )
        edges = {(a, b) for a, b in ends if None not in (a, b) and a != b}
        airports = {airport for edge in edges for airport in edge}
        for airport in airports:
            degrees = [sum(edge[side] == airport for edge in edges) for side in (0, 1)]
            yield airport, *degrees, *(
                degree / (len(airports) - 1) for degree in degrees
            )

    def cheapest_itinerary(self):
        flights = self.answers("flights", "data.flightOffers")
        hotels = self.answers("hotels", "data.hotels")
        for trip in (
            event for event in self.events if event.step == ("action", "plan_trip")
        ):
            fares = [extract_price(offer) for offer in flights.get(trip.event_id, [])]
            rates = [
                at(hotel, "property.priceBreakdown.grossPrice.value")
                for hotel in hotels.get(trip.event_id, [])
            ]
            fare, rate = (
                min(set(prices) - {None}, default=None) for prices in (fares, rates)
            )
            if fare is not None and rate is not None:
                hotel = extract_paths(
                    hotels[trip.event_id][rates.index(rate)],
                    "hotel_id",
                    "property.name",
                )
                yield trip.event_id, trip.conversation_id, fares.index(
                    fare
                ), fare, rates.index(rate), *hotel, rate

    def utterance_entities(self):
        for event in (event for event in self.events if event.event_type == "user"):
            plain, intent, found = parse_message(event.text)
            yield event.event_id, plain, intent, [name for name, _ in found], [
                value for _, value in found
            ]

    def place_resolution(self):
        known = {}
        for response in self.usable("places"):
            for slot in PLACE_SLOTS:
                offered = at(
                    response.json, "data.0.dest_id" if slot == "place" else "data.0.id"
                )
                if offered is not None and response.asked is not None:
                    known[slot, response.asked.strip().lower()] = offered
        for event in (
            e
            for e in self.events
            if e.event_type == "slot" and e.name in PLACE_SLOTS and e.text is not None
        ):
            name = event.text.strip().lower()
            found = known.get((event.name, name)) if name else None
            yield event.event_id, event.name, found, get_first_error(
                "resolved", empty=not name, not_found=found is None
            )

    def questions(self, intents, slot, search, answers):
        for event, memory in self.all_steps():
            if event.event_type == "user" and event.name in intents:
                shown = [
                    answers[a.event_id]
                    for a in memory.actions
                    if a.name == search and a.event_id in answers
                ]
                remembered = memory.raw[slot].text if slot in memory.raw else None
                yield event, parse_message(event.text)[2], remembered, (
                    shown[-1] if shown else None
                )

    def hotel_name_resolution(self):
        intents = ("hotel_info", "show_rooms", "show_sights")
        answers = self.answers("hotels", "data.hotels")
        for event, found, remembered, shown in self.questions(
            intents, "hotel_name", "search_hotels", answers
        ):
            wanted = dict(found).get("hotel_name", remembered)
            listed = [
                hotel
                for hotel in (shown or [])[:10]
                if wanted is not None and at(hotel, "hotel_id") is not None
            ]
            matches = [
                x
                for x in listed
                if short_name(x) is not None and short_name(x).lower() == wanted.lower()
            ]
            matches += [x for x in listed if str(x["hotel_id"]) == wanted]
            status = get_first_error(
                "resolved",
                no_search=not shown,
                no_name=wanted is None,
                not_found=not matches,
            )
            yield event.event_id, wanted, at(matches, "0.hotel_id"), status

    def booking_checks(self):
        intents = ("book_room", "book_flight", "show_stops")
        answers = self.answers("flights", "data.flightOffers")
        for event, found, remembered, shown in self.questions(
            intents, "flight_index", "search_flights", answers
        ):
            first, offers = dict(reversed(found)), {
                str(place): offer for place, offer in enumerate(shown or [])
            }
            wanted = first.get(
                "offer_index", remembered if event.name == "book_flight" else None
            )
            direct = all(
                len(items(segment, "legs")) < 2
                for segment in items(offers.get(wanted), "segments")
            )
            pointless = event.name == "show_stops" and direct
            unknown = wanted not in offers
            status = get_first_error(
                "accepted",
                no_search=shown is None,
                not_found=unknown,
                no_stops=pointless,
            )
            if event.name == "book_room":
                wanted, status = first.get("room_id"), get_first_error(
                    "accepted", not_found="room_id" not in first
                )
            yield event.event_id, event.name, wanted, status

    def requested_flight_legs(self):
        accepted = {
            event: wanted
            for event, _, wanted, status in self.booking_checks()
            if status == "accepted"
        }
        requests = {
            response.event_id: response.request_id
            for response in self.usable("flights")
        }
        legs = defaultdict(list)
        for leg in self.flight_legs():
            legs[leg[:2]].append(leg)
        for event, _, _, request in self.questions(
            ("show_stops",), "flight_index", "search_flights", requests
        ):
            for leg in legs[request, int(accepted.get(event.event_id, -1))]:
                yield event.event_id, event.conversation_id, *leg

    def next_action_audit(self):
        prescribed = defaultdict(list)
        for (kind, _), steps in self.scripts.items():
            for place, (event_type, name) in enumerate(
                steps if kind in ("rule", "story") else []
            ):
                if place and event_type == "action":
                    prescribed[tuple(steps[:place][-5:])].append(
                        (kind, -min(place, 5), name)
                    )
        for events in self.conversations():
            history = []
            for event in (event for event in events if event.event_type != "slot"):
                if event.event_type == "action":
                    best = min(
                        (
                            x
                            for n in range(1, 6)
                            for x in prescribed[tuple(history[-n:])]
                        ),
                        default=[None],
                    )[-1]
                    status = (
                        "unknown"
                        if best is None
                        else "match" if best == event.name else "mismatch"
                    )
                    yield event.event_id, event.conversation_id, event.name, best, status
                history.append(event.step)

    def slot_validation(self):
        for event, memory in self.all_steps():
            if event.event_type == "slot":
                yield event.event_id, event.conversation_id, event.name, memory.valid[
                    event.name
                ], memory.reason

    def slot_state(self):
        for events in self.conversations():
            *_, (_, memory) = self.walk(events)
            for entry in (
                entry for entry in memory.raw.values() if entry.text is not None
            ):
                yield entry.conversation_id, entry.name, entry.text, entry.event_id, entry.ts

    def form_progress(self, punctual=False):
        for events in self.conversations(punctual):
            *_, (last, memory) = self.walk(events)
            opened = [
                event.name
                for event in events
                if event.event_type == "action" and event.name in self.forms
            ]
            for form, slots in self.forms.items():
                missing = [slot for slot in slots if memory.valid.get(slot) is None]
                progress = len(slots) - len(missing), at(missing, "0"), not missing
                yield last.conversation_id, form, *progress, opened[-1:] == [form]

    def completed_requests(self, punctual=False):
        done = set()
        for event, memory in (
            step
            for events in self.conversations(punctual)
            for step in self.walk(events)
        ):
            for opened in [
                action for action in memory.actions if action.name in self.forms
            ][-1:]:
                values = [memory.valid.get(slot) for slot in self.forms[opened.name]]
                if None not in values and opened.event_id not in done:
                    done.add(opened.event_id)
                    yield opened.event_id, event.conversation_id, opened.name, event.event_id, event.ts, values

    def dialogue_sessions(self, punctual=False):
        for events in self.conversations(punctual):
            sessions, carried = [], []
            for event, memory in self.walk(events):
                if not sessions or event.ts - sessions[-1][1][-1].ts > timedelta(
                    hours=1
                ):
                    sessions.append((carried, []))
                sessions[-1][1].append(event)
                carried = sorted(
                    slot for slot, entry in memory.raw.items() if entry.text is not None
                )
            for number, (slots, run) in enumerate(sessions, start=1):
                n_messages = sum(event.event_type == "user" for event in run)
                yield run[0].conversation_id, number, run[0].ts, run[-1].ts, len(
                    run
                ), n_messages, slots

    def dialogue_sessions_stream(self):
        return [(row[0], *row[2:-1]) for row in self.dialogue_sessions(punctual=True)]

    def completed_requests_stream(self):
        return self.completed_requests(punctual=True)

    def form_progress_stream(self):
        return self.form_progress(punctual=True)

    slot_state_stream = slot_state
    cheapest_itinerary_stream = cheapest_itinerary
