"""Pure-Python reference parsers for checking Spark output, one page and hospital at a time."""

import html as html_module
import json
import re

LAYOUTS = ("coded", "prose", "cards", "inline", "rendered", "embedded", "api")

_NUMBER_PATTERN = r"(?<![0-9])([0-9]{1,4})\s*"
_HOURS_PATTERN = _NUMBER_PATTERN + r"(?:h|hr|hour)(?:s|\(s\))?(?![^\W\d_])"
_MINUTES_PATTERN = _NUMBER_PATTERN + r"(?:m|min|minute)(?:s|\(s\))?(?![^\W\d_])"


def strip_hidden_content(html):
    visible = ""
    while start := re.search(r"<!--|<(script|style)(?=[\s/>]|$)", html, re.I | re.A):
        visible = visible + html[: start.start()]
        html = html[start.end() :]
        end_pattern = rf"</{start[1]}(?=[\s/>]|$)[^>]*>?" if start[1] else "-->"
        end = re.search(end_pattern, html, re.I | re.A)
        html = html[end.end() :] if end else ""
    return visible + html


def plain(markup):
    return html_module.unescape(re.sub(r"<[A-Za-z/!][^>]*>?", "", markup))


def page_text(html):
    return plain(strip_hidden_content(html))


def blocks(html):
    fragments = re.split(
        r"(?ai)</?(?:div|p|li|h[1-6])(?=[\s/>]|$)[^>]*>?", strip_hidden_content(html)
    )
    return [text for text in map(plain, fragments) if text.strip()]


def parse_last_updated(html):
    return html.partition("Last Updated:")[2].partition("<")[0].strip() or None


def duration(text, joint=r"\s*(?:and)?\s*"):
    if match := re.search(_HOURS_PATTERN + joint + _MINUTES_PATTERN, text, re.I):
        return int(match[1]), int(match[2])
    if hours := re.search(_HOURS_PATTERN, text, re.I):
        return int(hours[1]), 0
    if minutes := re.search(_MINUTES_PATTERN, text, re.I):
        return 0, int(minutes[1])
    return None


def parse_page(page, hospitals, layout):
    """Parse a page with the given layout and return its readings as dicts."""
    candidates = [
        h for h in hospitals if (h["network"], h["layout"]) == (page["network"], layout)
    ]
    html = page["html"]
    if page["http_status"] != 200 or html is None or not candidates:
        return []
    readings = {"embedded": _parse_embedded, "api": _parse_api}.get(
        layout, lambda _: []
    )(html)
    parsers = {
        "coded": _parse_coded,
        "prose": _parse_prose,
        "cards": _parse_cards,
        "rendered": _parse_rendered,
    }
    for hospital in candidates if layout != "api" else ():
        if wait := parsers.get(layout, _parse_inline)(html, hospital, candidates):
            readings.append(
                {**hospital, **_build_wait_fields(*wait), "found_in": "text"}
            )
    if layout in ("embedded", "api"):
        readings = deduplicate_by_name(readings)
    timestamps = {
        "scraped_at": page["fetched_at"],
        "source_updated": parse_last_updated(html),
    }
    return [{**page, **timestamps, **reading} for reading in readings]


def parse_all_layouts(page, hospitals):
    readings = deduplicate_by_name(
        row for layout in LAYOUTS for row in parse_page(page, hospitals, layout)
    )
    hospitals_by_name = {
        h["hospital_name"]: h for h in hospitals if h["network"] == page["network"]
    }
    for reading in readings:
        name = reading["hospital_name"]
        hospital = hospitals_by_name.get(
            name, {"hospital_code": name.lower().replace(" ", "_")}
        )
        reading["hospital_code"] = hospital["hospital_code"]
        reading.update(
            {field: hospital.get(field) or "" for field in ("city", "region")}
        )
    return readings


def deduplicate_by_name(readings):
    first_by_name = {}
    for reading in readings:
        first_by_name.setdefault(reading["hospital_name"], reading)
    return list(first_by_name.values())


def _build_wait_fields(hours, minutes):
    total = None if hours is None else 60 * hours + minutes
    return {"wait_hours": hours, "wait_minutes": minutes, "wait_total_minutes": total}


def _parse_coded(html, hospital, _all):
    wait_pattern = r"([0-9]{1,4})\s*hour\(s\)\s*and\s*([0-9]{1,4})\s*minute\(s\)"
    match = re.search(
        re.escape(hospital["hospital_code"]) + wait_pattern, page_text(html), re.I
    )
    return match and (int(match[1]), int(match[2]))


def _extract_passage(text, start_marker, end_markers):
    rest = text.partition(start_marker.lower())[2]
    offsets = [
        rest.find(marker.lower()) for marker in end_markers if marker.lower() in rest
    ]
    return rest[: min(offsets, default=None)]


def _parse_hours_and_minutes(passage):
    hours = re.search(_NUMBER_PATTERN + "(?:hour|hr)", passage)
    minutes = hours and re.search(_NUMBER_PATTERN + "min", passage[hours.end() :])
    return hours and int(hours[1]), minutes and int(minutes[1])


def _parse_prose(html, hospital, hospitals):
    other_names = [h["hospital_name"] for h in hospitals if h is not hospital]
    passage = _extract_passage(
        page_text(html).lower(), hospital["hospital_name"], other_names
    )
    hours, minutes = _parse_hours_and_minutes(passage)
    if minutes is not None:
        return hours, minutes
    minutes_match = re.search(_NUMBER_PATTERN + "min", passage)
    return minutes_match and (0, int(minutes_match[1]))


def _parse_rendered(html, hospital, hospitals):
    text = page_text(html).lower()
    headings = [
        h[field] for h in hospitals for field in ("hospital_name", "city") if h[field]
    ]
    for heading in (hospital["hospital_name"], hospital["city"]):
        if heading and heading.lower() in text:
            hours, minutes = _parse_hours_and_minutes(
                _extract_passage(text, heading, headings)
            )
            return None if hours is None else (hours, minutes or 0)
    return None


def _short_name(hospital):
    return hospital["hospital_name"].replace(" Hospital", "").lower()


def _find_first_positive_duration(texts):
    return next((wait for wait in map(duration, texts) if wait and sum(wait)), None)


def _parse_cards(html, hospital, _all):
    texts = blocks(html)
    indices = [
        i for i, text in enumerate(texts) if _short_name(hospital) in text.lower()
    ]
    return _find_first_positive_duration(" ".join(texts[i : i + 4]) for i in indices)


def _parse_inline(html, hospital, _all):
    names = (hospital["hospital_name"].lower(), _short_name(hospital))
    return _find_first_positive_duration(
        text for text in blocks(html) if any(name in text.lower() for name in names)
    )


def _parse_json_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def _parse_embedded(html):
    readings = []
    for entry in map(_parse_json_object, re.findall(r"\{[^{}]*\}", html)):
        name = entry.get("hospital")
        text = entry.get("wait")
        if isinstance(name, str) and isinstance(text, str) and (wait := duration(text)):
            readings.append(
                {"hospital_name": name, **_build_wait_fields(*wait), "found_in": "json"}
            )
    return readings


def _parse_api(html):
    def parse_count(value):
        return value if type(value) is int and value >= 0 else None

    payload, readings = _parse_json_object(html), []
    for entry in payload.get("hospitals") or ():
        if isinstance(entry, dict) and entry.get("name") is not None:
            total = parse_count(entry.get("wait_minutes"))
            readings.append(
                {
                    "hospital_name": entry["name"],
                    "source_updated": payload.get("updated"),
                    **_build_wait_fields(
                        *((None, None) if total is None else divmod(total, 60))
                    ),
                    "patients_total": parse_count(entry.get("patients_total")),
                    "patients_waiting": parse_count(entry.get("patients_waiting")),
                }
            )
    return readings
