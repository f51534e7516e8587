"""Schema-on-read parsing of JSON payloads and feed envelopes.

A payload is the JSON object a feed reports for one station; only
``city.name`` and ``aqi`` are read.  Parsing is strict JSON: single quotes,
bare ``NaN`` tokens and truncated text are malformed.  Of repeated members the
last one counts.

Checks run in a fixed order and the first failing one names the record:

``malformed_json``  the value is null or not JSON at all;
``missing_city``    not an object, no object member ``city``, or
                    ``city.name`` missing or JSON null;
``bad_aqi``         ``aqi`` missing, null, or neither a number nor a string
                    that, trimmed of white space, reads as a double
                    (``NaN`` and ``Infinity`` read as doubles).

A numeric ``name`` is taken as its JSON text and an empty one is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MALFORMED_JSON = "malformed_json"
MISSING_CITY = "missing_city"
BAD_AQI = "bad_aqi"
FETCH_ERROR = "fetch_error"
BAD_ENVELOPE = "bad_envelope"

# Reasons of a raw payload, in the order the checks run.
PAYLOAD_REASONS = (MALFORMED_JSON, MISSING_CITY, BAD_AQI)
# Reasons of a fetched feed response, in the order the checks run.
RESPONSE_REASONS = (FETCH_ERROR, BAD_ENVELOPE, MISSING_CITY, BAD_AQI)

_CORRUPT = "_corrupt_record"
_END_MARK = "end of text"
# Strict JSON: the reader otherwise accepts single quotes and bare NaN tokens.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT,
}
# ``aqi`` is read as text so that both 57 and "57" parse; a string field
# receives the JSON text of a non-string value.
PAYLOAD_SCHEMA = f"city struct<name: string>, aqi string, {_CORRUPT} string"
# Each component is kept as JSON text, since any member may be of another type.
COMPONENTS_SCHEMA = f"city struct<name: string>, components map<string, string>, {_CORRUPT} string"
# ``data`` is read twice: as a variant, which keeps its JSON type, and as
# text, which survives duplicate member names that a variant refuses.
ENVELOPE_VARIANT_SCHEMA = f"data variant, {_CORRUPT} string"
ENVELOPE_TEXT_SCHEMA = f"data string, {_CORRUPT} string"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json(text: str | Column) -> Column:
    """True when ``text`` is one strict JSON value of any type and nothing else.

    The reader stops after the first value and ignores what follows, so the
    text is read as the first element of an array whose second is a marker:
    anything but one whole value changes what follows the first element or breaks
    the array.  Repeated member names are valid.
    """
    framed = F.concat(F.lit("["), _col(text), F.lit(f',"{_END_MARK}"]'))
    parts = F.from_json(framed, "array<string>", STRICT_JSON)
    return F.coalesce(F.slice(parts, 2, 2) == F.array(F.lit(_END_MARK)), F.lit(False))


def parse_payload(text: str | Column) -> Column:
    """Parse payload text into ``struct<city, aqi, reject_reason>``.

    ``city`` and ``aqi`` are null when the record is rejected.  To parse
    each record once, select ``payload_json`` into its own column first and
    pass it to ``classify_payload``.
    """
    t = _col(text)
    return classify_payload(t, payload_json(t))


def payload_json(text: str | Column) -> Column:
    """The strict ``from_json`` parse of payload text (``city.name``, ``aqi`` and the corrupt flag)."""
    return F.from_json(_col(text), PAYLOAD_SCHEMA, STRICT_JSON)


def classify_payload(text: Column, parsed: Column) -> Column:
    """``struct<city, aqi, reject_reason>`` from payload text and its ``payload_json``."""
    name = parsed["city"]["name"]
    aqi = parsed["aqi"].try_cast("double")
    reason = (
        F.when(~is_json(text), F.lit(MALFORMED_JSON))
        .when(name.isNull(), F.lit(MISSING_CITY))
        .when(aqi.isNull(), F.lit(BAD_AQI))
    )
    ok = reason.isNull()
    return F.struct(
        F.when(ok, name).alias("city"),
        F.when(ok, aqi).alias("aqi"),
        reason.alias("reject_reason"),
    )


def marked_texts(text: str | Column) -> Column:
    """``text`` in which a string that begins like an object gets a leading NUL, so that it isn't taken for one.

    The reader hands objects and strings over alike where it is asked for text.  In
    valid JSON a quote before a brace always opens a string.
    """
    t = _col(text)
    marked = F.regexp_replace(t, r'(?<!\\)"(?=\{)', r'"\\u0000')
    return F.when(t.contains('"{'), marked).otherwise(t)


def _number(value: Column) -> Column:
    """A variant as a double if it is a JSON number, else null."""
    return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(value, "$", "double"))


def component_values(components: str | Column) -> Column:
    """``array<struct<pollutant, v>>`` of a payload's components; ``v`` is null unless it is a number.

    The reader keeps repeated members of a map, so all but the last are left out here.
    """
    members = F.map_entries(_col(components))
    names = F.map_keys(_col(components))
    last = F.filter(members, lambda m, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), m["key"]))
    return F.transform(last, lambda m: F.struct(
        m["key"].alias("pollutant"), _number(F.from_json(m["value"], "v variant", STRICT_JSON)["v"]).alias("v")))


def daily_outlooks(text: str | Column) -> Column:
    """``array<struct<days_ahead, avg>>`` from ``outlook.daily`` of a valid payload; both are null for other elements.

    A list whose elements all have a finite number and a text is read in one go; only
    others are taken apart element by element.
    """
    t = _col(text)
    listed = F.from_json(
        F.when(t.contains('"daily"'), t), f"outlook struct<daily: array<struct<avg: double, day: string>>>, {_CORRUPT} string", STRICT_JSON)

    def usual(x: Column) -> Column:
        return F.coalesce((F.abs(x["avg"]) < float("inf")) & x["day"].isNotNull(), F.lit(False))

    whole = F.get(F.filter(F.array(listed), lambda p: p[_CORRUPT].isNull() & F.forall(p["outlook"]["daily"], usual)), F.lit(0))
    return F.coalesce(F.transform(whole["outlook"]["daily"], lambda x: _outlook(x["day"], x["avg"])), _mixed_outlooks(t))


def _outlook(day: Column, avg: Column) -> Column:
    ahead = F.when(day.rlike(r"^d[0-9]+\z"), F.substring(day, 2, 1 << 30).try_cast("int"))
    return F.struct(ahead.alias("days_ahead"), avg.alias("avg"))


def _mixed_outlooks(t: Column) -> Column:
    """``daily_outlooks`` of a list that may hold anything."""
    daily = F.from_json(F.when(t.contains('"daily"'), marked_texts(t)), "outlook struct<daily: array<string>>", STRICT_JSON)["outlook"]["daily"]

    def outlook(element: Column) -> Column:
        found = F.from_json(element, "avg variant, day variant", STRICT_JSON)
        day = F.when(F.schema_of_variant(found["day"]) == "STRING", F.try_variant_get(found["day"], "$", "string"))
        return _outlook(day, _number(found["avg"]))

    return F.transform(daily, outlook)


def station(text: str | Column) -> Column:
    """``struct<station_id, city, latitude, longitude>`` of a payload that names a station and its place, else null.

    The id must be a whole number of 64 bits, the name a string, and ``geo`` a list that
    begins with two numbers.
    """
    t = _col(text)
    found = F.from_json(t, "station_id variant, city struct<name: variant, geo: array<variant>>", STRICT_JSON)
    number, name, geo = found["station_id"], found["city"]["name"], found["city"]["geo"]
    whole = F.when(F.schema_of_variant(number) == "BIGINT", F.try_variant_get(number, "$", "long"))
    place = F.struct(
        whole.alias("station_id"), F.when(F.schema_of_variant(name) == "STRING", F.try_variant_get(name, "$", "string")).alias("city"),
        _number(F.get(geo, F.lit(0))).alias("latitude"), _number(F.get(geo, F.lit(1))).alias("longitude"))
    complete = F.forall(F.array(*(place[c].isNull() for c in ("station_id", "city", "latitude", "longitude"))), lambda missing: ~missing)
    return F.when(is_json(t) & complete, place)


def envelope_json(body: str | Column) -> tuple[Column, Column]:
    """The two strict parses of a response body: ``data`` as a variant and as text."""
    b = _col(body)
    return (
        F.from_json(b, ENVELOPE_VARIANT_SCHEMA, STRICT_JSON),
        F.from_json(b, ENVELOPE_TEXT_SCHEMA, STRICT_JSON),
    )


def unwrap_envelope(
    body: str | Column, as_variant: Column | None = None, as_text: Column | None = None
) -> Column:
    """Unwrap a feed response body into ``struct<payload, is_object, envelope_ok>``.

    ``payload`` is the member ``data`` written as compact JSON text, whatever
    its type: an object, a string with its quotes, or ``null`` for a JSON
    null.  ``envelope_ok`` is false when the body is not a JSON object with a
    member ``data``.  ``is_object`` tells whether ``data`` is a JSON object.
    No status member is checked.  Pass the columns of ``envelope_json`` to
    parse each body once.
    """
    b = _col(body)
    if as_variant is None or as_text is None:
        as_variant, as_text = envelope_json(b)
    is_object_body = is_json(b) & as_text.isNotNull() & as_text[_CORRUPT].isNull()
    has_data = F.array_contains(F.json_object_keys(b), F.lit("data"))
    envelope_ok = F.coalesce(is_object_body & has_data, F.lit(False))
    # Duplicate member names make the variant parser give up; the text form
    # then carries the member as written, which is JSON unless it was a string.
    raw = as_text["data"]
    raw_json = F.when(is_json(raw), raw).otherwise(F.regexp_extract(F.to_json(F.array(raw)), r"^\[(.*)\]$", 1))

    def unwrap(found: Column) -> Column:
        payload = F.when(found["ok"], F.coalesce(found["json"], raw_json, F.lit("null")))
        return F.struct(
            payload.alias("payload"),
            F.coalesce(payload.startswith("{"), F.lit(False)).alias("is_object"),
            found["ok"].alias("envelope_ok"),
        )

    # As the only element of an array, what was found is worked out once for all three members.
    found = F.struct(envelope_ok.alias("ok"), F.to_json(as_variant["data"]).alias("json"))
    return F.get(F.transform(F.array(found), unwrap), F.lit(0))
