"""Pure Python reference implementations of the file parsers and text rules, built on standard library parsers."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import regex

from airside.schemas import EXPORTED_COMMENTS, FLIGHTS, WEATHER_RECORD


class Element:
    def __init__(self, tag: str = "", attributes=()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []

    def select(
        self, tag: str, css_class: str | None = None, **attrs: str
    ) -> Iterator[Element]:
        for child in (child for child in self.children if isinstance(child, Element)):
            has_class = (
                css_class is None
                or css_class in child.attributes.get("class", "").split()
            )
            if (
                child.tag == tag
                and has_class
                and attrs.items() <= child.attributes.items()
            ):
                yield child
            yield from child.select(tag, css_class, **attrs)

    def first(self, *selector, **attrs) -> Element:
        return next(self.select(*selector, **attrs), Element())

    def raw_text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.raw_text()
            for child in self.children
        )

    def text(self) -> str | None:
        return self.raw_text().strip() if self.tag else None


class Page(HTMLParser):
    def __init__(self, body: str | None):
        super().__init__()
        self.root = Element("page")
        self._open = [self.root]
        self.feed(body or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self._open[-1].children.append(Element(tag, attrs))
        if tag not in ("br", "img", "meta"):
            self._open.append(self._open[-1].children[-1])

    def handle_endtag(self, tag):
        while (
            any(element.tag == tag for element in self._open)
            and self._open.pop().tag != tag
        ):
            pass

    def handle_data(self, data):
        self._open[-1].children.append(data)


def reviews(file: dict) -> Iterator[dict]:
    airline = re.search("airline-reviews/([^/]+)", file["path"])
    entries = (
        Page(file["body"])
        .root.first("article", "comp_reviews-airline")
        .select("article")
    )
    for position, entry in enumerate(entries, start=1):
        rating = (entry.first("div", "rating-10").text() or "").split("/")[0].strip()
        title, text = (
            entry.first("h2", "text_header").text(),
            entry.first("div", "text_content").text(),
        )
        last_row = [Element(), *entry.first("table", "review-ratings").select("tr")][-1]
        yield {
            "position": position,
            "airline": airline and airline[1],
            "username": entry.first("h3").first("span", itemprop="name").text(),
            "rating": int(rating) if rating.isdigit() else 0,
            "title": title and "".join(char for char in title if char not in '"“”'),
            "published_date": entry.first("h3").first("time").text(),
            "verified": (text or "").startswith("✅ Trip Verified |"),
            "review": text
            and text.split("|")[:2][-1].strip().translate(str.maketrans("’“”", '\'""')),
            "recommend": last_row.first("td", "review-value").text(),
        }


def award_entries(file: dict) -> Iterator[dict]:
    year = re.search(r"(\d{4})/?$", file["path"])
    page = Page(file["body"]).root
    layouts = (
        [("row mb-2 awards-list", "h4", "mb-0 text-responsive-h4")] if year else []
    )
    if year and year[1] == "2017":
        layouts.insert(
            0, ("row mb-g awards-list", "h2", "d-none d-lg-block text-responsive-h3")
        )
    names = [
        entry.first(tag, **{"class": heading_class}).text()
        for row_class, tag, heading_class in layouts
        for entry in page.select("div", **{"class": row_class})
    ]
    for rank, name in enumerate(names, start=1):
        yield {"year": int(year[1]), "rank": rank, "airline": name}


def exported_comments(file: dict) -> Iterator[dict]:
    header, *records = [
        record
        for record in csv.reader(io.StringIO(file["body"] or "", newline=""))
        if record
    ] or [[]]
    for record_no, record in enumerate(records, start=1):
        if len(record) == len(header):
            row = {
                name: dict(zip(header, record)).get(name) or None
                for name in EXPORTED_COMMENTS
            }
            score = (
                int(row["score"])
                if re.fullmatch(r"[+-]?\d+", row["score"] or "")
                else None
            )
            yield row | {"record_no": record_no, "score": score}


def weather_records(file: dict) -> Iterator[dict]:
    path_match = re.search(r"/(\d{4})/(\d\d?)\.json$", file["path"])
    try:
        document = json.loads(file["body"] or "", parse_int=float)
    except ValueError:
        return
    for record in document if isinstance(document, list) else [document]:
        if isinstance(record, dict):
            types = {
                name: float if dtype == "double" else str
                for name, dtype in WEATHER_RECORD.items()
            }
            row = {
                name: record[name] if isinstance(record.get(name), dtype) else None
                for name, dtype in types.items()
            }
            yield row | {
                "year": path_match and path_match[1],
                "month": path_match and path_match[2].zfill(2),
            }


def flight_lines(file: dict) -> Iterator[dict]:
    header, *lines = re.split(r"\r?\n", file["body"] or "")
    header = re.sub("op_carrier_fl_num|fl_number", "flightnum", header.lower())
    names = (
        re.sub("op_carrier|airline_code", "uniquecarrier", header)
        .replace("_", "")
        .split(",")
    )
    for line_no, line in enumerate(lines, start=2):
        if line:
            rejected = len(line.split(",")) != len(names)
            fields = {} if rejected else dict(zip(names, line.split(",")))
            row = {
                name: _parse_flight_value(fields.get(name, ""), name, dtype)
                for name, dtype in FLIGHTS.items()
            }
            yield row | {
                "line_no": line_no,
                "rejected": rejected,
                "date": _parse_flight_date(fields),
            }


def _parse_flight_value(text: str, name: str, dtype: str):
    if dtype == "string":
        return (
            None if text == "" or (text == "NA" and name != "uniquecarrier") else text
        )
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    if dtype == "double":
        return float(text)
    integer_part = int(text.split(".")[0])
    limit = 2**31 if dtype == "int" else 2**63
    return integer_part if -limit <= integer_part < limit else None


def _parse_flight_date(fields: dict) -> dt.date | None:
    try:
        if re.fullmatch(r"\d{4}-\d\d-\d\d", fields.get("fldate", "")):
            return dt.date.fromisoformat(fields["fldate"])
        return dt.date(
            *[
                _parse_flight_value(fields.get(part, ""), part, "int")
                for part in ("year", "month", "dayofmonth")
            ]
        )
    except (TypeError, ValueError):
        return None


def words(text: str) -> list[str]:
    tokens = regex.split(r"\p{White_Space}", text.lower())
    cleaned = (
        "".join(c for c in token if (c.isalnum() or c == "_") and not c.isdecimal())
        for token in tokens
    )
    return [word for word in cleaned if word]


def terms(normalised: str) -> list[str]:
    unigrams = [word for word in normalised.split(" ") if len(word) > 1]
    return unigrams + [
        f"{first} {second}" for first, second in zip(unigrams, unigrams[1:])
    ]


def split_into_chunks(text: str, max_length: int) -> list[str]:
    if len(text) <= max_length:
        return [text]
    prefix, separator, _ = text[:max_length].rpartition(" ")
    chunk = prefix if separator else text[:max_length]
    return [chunk, *split_into_chunks(text.removeprefix(chunk).strip(), max_length)]


def roc_auc(rows: list[dict], score_column: str = "probability") -> float:
    positives, negatives = (
        [row[score_column] for row in rows if row["actual"] == label]
        for label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
