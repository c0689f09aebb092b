"""Small edge-case test tables. All names, posts, reviews and malformed files are synthetic."""

from __future__ import annotations

import datetime as dt

from airside.schemas import READINGS

PULLED_AT = dt.datetime(2024, 1, 7)


def add_sequence_numbers(column: str, rows: list[dict]) -> list[dict]:
    return [row | {column: number} for number, row in enumerate(rows, start=1)]


def make_early_flight(**overrides) -> dict:
    schedule = {
        "year": 2008,
        "month": 2,
        "dayofmonth": 29,
        "crsdeptime": 100,
        "crsarrtime": 300,
    }
    return (
        schedule
        | {
            "uniquecarrier": "AA",
            "flightnum": 1,
            "origin": "HUB",
            "dest": "FAR",
            "cancelled": 0,
        }
        | overrides
    )


def make_later_flight(**overrides) -> dict:
    schedule = {
        "fl_date": "2019-01-01",
        "origin": "HUB",
        "dest": "FAR",
        "crs_dep_time": 100,
        "crs_elapsed_time": 60.0,
    }
    return (
        schedule
        | {"distance": 500.0, "cancelled": 0.0, "dep_delay": 0.0, "arr_delay": 0.0}
        | overrides
    )


def make_response(
    times: list[str | None] | None,
    start_value: float = 1.0,
    lists: dict | None = None,
    **overrides,
) -> dict:
    readings = {
        name: [start_value + i for i in range(len(times or []))] for name in READINGS
    }
    request_params = {
        "latitude_deg": 33.94005,
        "longitude_deg": -118.40805,
        "start_date": "2019-01-01",
        "end_date": "2019-01-31",
    }
    return (
        request_params
        | {
            "fetched_at": PULLED_AT,
            "hourly": {"time": times} | readings | (lists or {}),
        }
        | overrides
    )


def post(id: str, **overrides) -> dict:
    text = {
        "title": "Delayed again",
        "content": "The crew was very good but the delays were not good",
    }
    metadata = {
        "date": "2023-08-02 10:00:00",
        "username": "ann",
        "comment_count": 1,
        "score": 1,
        "subreddit": "AlphaAir",
    }
    return {"id": id, "pulled_at": PULLED_AT} | text | metadata | overrides


def make_comment(id: str, **overrides) -> dict:
    metadata = {
        "date": "2023-08-03 10:00:00",
        "username": "bob",
        "score": 1,
        "post_id": "p1",
        "parent_id": "na",
    }
    return (
        {"id": id, "pulled_at": PULLED_AT, "content": "The seats are bad"}
        | metadata
        | overrides
    )


def review(username: str | None, **overrides) -> dict:
    text = {
        "title": "Good flight",
        "review": "The meal was never bad",
        "published_date": "3rd March 2019",
    }
    rating_fields = {"rating": 7, "verified": True, "recommend": "yes"}
    return (
        {"airline": "alpha-air", "username": username, "pulled_at": PULLED_AT}
        | text
        | rating_fields
        | overrides
    )


def file(kind: str, path: str, body: str | None) -> dict:
    return {"kind": kind, "path": path, "body": body, "fetched_at": PULLED_AT}


def word(text: str, **overrides) -> dict:
    return {"word": text, "is_stop": False, "is_negator": False} | overrides


_LATER_FLIGHTS = [
    {},
    *[make_later_flight()] * 3,
    *[
        make_later_flight(crs_dep_time=time)
        for time in (None, -45, 0, 29, 30, 129, 170, 2329, 2330, 2400, 10000, 2**40)
    ],
    *[
        make_later_flight(fl_date=day)
        for day in (
            None,
            "",
            "2019-1-1",
            "2019-02-29",
            "0000-01-01",
            "2019-01-01 ",
            "2019-01-01\n",
        )
    ],
    *[
        make_later_flight(origin=code)
        for code in (
            None,
            "",
            "hub",
            "HUB ",
            "GAP",
            "TWIN",
            "NEW",
            "QZA",
            "QZB",
            "ZERO",
        )
    ],
    make_later_flight(fl_date="2020-02-10"),
    make_later_flight(fl_date="2019-03-10"),
    make_later_flight(
        cancelled=1.0, cancellation_code="B", weather_delay=16.0, nas_delay=-3.0
    ),
    make_later_flight(cancelled=1.0, cancellation_code="b", crs_elapsed_time=None),
    make_later_flight(
        cancelled=None,
        cancellation_code="B",
        diverted=1.0,
        weather_delay=15.0,
        security_delay=2.0,
    ),
    *[
        make_later_flight(dep_delay=d, arr_delay=a)
        for d, a in ((-0.0, 20.0), (16.0, 16.0), (16.0, 15.0), (None, 30.0))
    ],
]
_CARRIERS = ("AA", "aa", None, "NA", "", "Ünï", "AA", "ZZ", "AA")
_ARRIVAL_NUMBERS = (1745.9, -0.5, None, 1e30, 2.0**63, 905.0)
_ARRIVAL_TEXTS = (
    "1745",
    "0905",
    "1745.9",
    "-7.9",
    "+5",
    "NA",
    "12:40",
    "",
    " 5",
    "5.",
    ".5",
    "1e3",
    "٥",
    "9" * 20,
    None,
)

_AIRPORT_DIRECTORY_CSV = "\r\n".join(
    [
        '1,"New ""Old Mill"", North","Town","Land","NEW","YNEW",10.5,20.5,12,-5,"U","Land/Zone","airport","List"',
        '2,"New Field", Town ,"","NEW",\\N,33.9401,-118.4081,1.5,5.75,"U","\\N","airport","List"',
        '3,"No Position","Town","Land","NEW","YNEW",\\N,1.0,inf,nan,"U","Land/Zone","airport",',
        '4,"Short line"',
        "",
        'x,"Hub","Town","Land","HUB","YHUB",1.0,2.0,3,1.5,"U","Land/Zone","airport","List"',
        '6,"Patched","Town","Land","QZB","YQZB",3.0,4.0,3,1,"U","Land/Zone","airport","List"',
        '7,"Unflown","Town","Land","OFF","YOFF",3.0,4.0,3,1,"U","Land/Zone","airport","List"',
        '8,"Long line","Town","Land","NEW","YNEW",3.0,4.0,3,1,"U","Land/Zone","airport","List",""',
    ]
)

_REVIEW_PAGE = """<html><!-- <article class="comp_reviews-airline"><article>hidden</article></article> -->
<script>var markup = '<article class="comp_reviews-airline">';</script>
<article class="comp_reviews-airline-teaser"><article><h2 class="text_header">Advert</h2></article></article>
<article data-class="comp_reviews-airline"><article><h2 class="text_header">Advert</h2></article></article>
<ARTICLE id=list CLASS='comp comp_reviews-airline'>
 <article title="a > b"><div class="big rating-10"> <span> 9 </span>/<span>10</span></div>
  <h2 class="text_header"> “Fish &amp; chips&quot; </h2>
  <span itemprop="name">Outside the byline</span>
  <h3><span itemprop="author"><span itemprop=name>A &Eacute;tienne&nbsp;</span></span><time>1st May 2020</time></h3>
  <div class="text_content">✅ <b>Trip Verified</b> | It’s “fine”, 1 < 2 <div>nested</div> &lt;b&gt; tail | dropped</div>
  <table class="review-ratings"><tr><td class="review-value">Front</td></tr>
   <tr><td>Recommended</td><td class="review-value rating-yes"> yes </td></tr></table></article>
 <article><div class="rating-10">na</div><div class="text_content">✅ Trip Verified| no space</div>
  <table class="review-ratings"><tr><td class="review-value">Front</td></tr><tr><td>None</td></tr></table></article>
 <article><h2 class="text_header"></h2><div class="text_content">One&#124;two\r\nlines</div></article>
 <article></article>
</ARTICLE>
<article><h2 class="text_header">After the list</h2></article></html>"""

_AWARD_PAGE = """<div class="row mb-2 awards-list"><div><h4 class="mb-0">Wrong</h4></div>
<div><h4 class="mb-0 text-responsive-h4">\n <b>Small</b> &amp; Co </h4>
<h4 class="mb-0 text-responsive-h4">5</h4></div></div>
<div class="row mb-2 awards-list"><div>No heading</div></div><h4 class="mb-0 text-responsive-h4">Outside</h4>
<div class="row mb-2 awards-list wide"><h4 class="mb-0 text-responsive-h4">Other class</h4></div>
<div class="row mb-g awards-list"><h2 class="d-none d-lg-block text-responsive-h3">LARGE</h2></div>"""

_HOURLY_RECORD_JSON = '{"time": "2024-09-01T00:00", "rain": 1, "snowfall": 2.5e-1, "latitude_deg": 33.94005, "start_date": null}'

_FILES = [
    file("airport_directory", "airports.dat", _AIRPORT_DIRECTORY_CSV),
    file("airport_directory", "failed.dat", None),
    file(
        "flight_csv",
        "early.csv",
        "Origin,DayofMonth,YEAR,Month,UniqueCarrier,FlightNum,DepDelay\r\nNA,29,2008.0,2,NA,12.9,inf\r\n\r\n"
        " X ,30,2008,2,,3000000000,-1.50\r\ncut,1\r\nA,1,2008,1,AA,1,1,long\r\n \r\n",
    ),
    file(
        "flight_csv",
        "later.csv",
        'FL_DATE,AIRLINE_CODE,fl_number,CRS_ARR_TIME,Unnamed: 27\n2019-01-01,AA,7,12:40,\n1/2/2019,"AA,NaN,0905,',
    ),
    file("flight_csv", "header_only.csv", "FL_DATE"),
    file("flight_csv", "empty.csv", ""),
    file("flight_csv", "failed.csv", None),
    file(
        "weather_json",
        "drop/2024/9.json",
        f"[{_HOURLY_RECORD_JSON},\n{_HOURLY_RECORD_JSON}, 5, null, [{_HOURLY_RECORD_JSON}], {{}}]",
    ),
    file("weather_json", "drop/2025/12.json", _HOURLY_RECORD_JSON),
    file(
        "weather_json",
        "drop/other/x.json",
        '[{"rain": "1.5", "snowfall": true, "visibility": [1], "temperature_2m": -0.5}]',
    ),
    *[
        file("weather_json", "drop/2024/01.json", body)
        for body in (
            None,
            "",
            "[]",
            f"[{_HOURLY_RECORD_JSON},",
            f"[{_HOURLY_RECORD_JSON}] x",
            f"{_HOURLY_RECORD_JSON},{_HOURLY_RECORD_JSON}",
        )
    ],
    file(
        "comment_csv",
        "a.csv",
        'Unnamed: 0,score,id,content\r\n0,1.0,a," x,""y""\r\n\nz\\"\r\n\r\n'
        '1,-3,b,null\r\n2,1,short\r\n3,na,"",5" disk\r\n',
    ),
    file("comment_csv", "b.csv", '\nid,"username",ID\na,"""",A\n,,\nc,d,"cut, here\n'),
    file("comment_csv", "empty.csv", ""),
    file("comment_csv", "failed.csv", None),
    file(
        "review_page", "https://reviews.example/airline-reviews/alpha-air/page/1/", None
    ),
    file(
        "review_page",
        "https://reviews.example/airline-reviews/alpha-air/page/1/",
        _REVIEW_PAGE,
    ),
    file(
        "review_page",
        "https://reviews.example/airline-reviews/alpha-air/page/2/",
        "<p>Too many requests.</p>",
    ),
    file(
        "review_page", "https://reviews.example/airline-reviews/alpha-air/page/2/", None
    ),
    file(
        "review_page",
        "https://reviews.example/other/",
        '<article class="comp_reviews-airline"><article><h3><time>cut',
    ),
    *[
        file("ranking_page", f"https://awards.example/top-{suffix}", _AWARD_PAGE)
        for suffix in ("2016/", "2017", "all/")
    ],
    file("ranking_page", "https://awards.example/top-2015/", None),
    file(
        "ranking_json",
        "a.json",
        '[[2019, 2, "Alpha Air"], [2019, 1, "Shared"], [2020, 1, "alpha air"], [2020, 2, ""], [2020, 3, " "]]',
    ),
    file(
        "ranking_json",
        "b.json",
        '[[2020, 9, "Alpha Air"], [2020, 9, "Alpha Air"], ["2019", 1.5, null], [2021], [], [null, true, "x"], 7]',
    ),
    file("ranking_json", "cut.json", '[[2019, 1, "Alpha Air"], [20'),
    file("ranking_json", "copy.json.bak", '[[2019, 1, "Alpha Air"]]'),
    file("ranking_json", "failed.json", None),
]

_COMMENT_CHAIN = [
    make_comment(f"chain{n}", parent_id=f"t1_chain{n - 1}" if n else "t3_p1")
    for n in range(12)
]

TABLES = {
    "flights_early": [
        {},
        *[make_early_flight()] * 2,
        *[
            make_early_flight(year=y, month=m, dayofmonth=d)
            for y, m, d in ((1900, 2, 29), (2008, None, 3), (2008, 13, 1), (0, 1, 1))
        ],
        *[
            make_early_flight(year=y, month=m, dayofmonth=d)
            for y, m, d in ((10000, 1, 1), (2**40, 1, 1), (2008, 1, 0), (1, 1, 1))
        ],
        make_early_flight(flightnum=2**31, crsarrtime=None, dayofmonth=2**40),
        make_early_flight(
            cancelled=1, cancellationcode="A", carrierdelay=5.0, diverted=1
        ),
        make_early_flight(cancelled=1, cancellationcode=""),
        make_early_flight(
            cancelled=None,
            cancellationcode="B",
            uniquecarrier="ZZ",
            securitydelay=0.5,
            nasdelay=-1.0,
        ),
        make_early_flight(cancelled=1, uniquecarrier="NA", diverted=1),
        make_early_flight(
            cancelled=1,
            cancellationcode="C",
            uniquecarrier=None,
            diverted=1,
            lateaircraftdelay=9.0,
        ),
    ],
    "flights_middle": [
        row
        | {
            "op_carrier": _CARRIERS[n % 9],
            "op_carrier_fl_num": 5,
            "crs_arr_time": _ARRIVAL_NUMBERS[n % 6],
        }
        for n, row in enumerate(_LATER_FLIGHTS)
    ]
    * 2,
    "flights_recent": [
        row | {"airline_code": _CARRIERS[n % 9], "crs_arr_time": _ARRIVAL_TEXTS[n % 15]}
        for n, row in enumerate(_LATER_FLIGHTS)
    ],
    "origin_coordinates": add_sequence_numbers(
        "line_no",
        [
            dict(zip(("origin", "latitude_deg", "longitude_deg"), values))
            for values in (
                ("HUB", 33.9401, -118.4081),
                ("HUB", 1.0, 2.0),
                ("GAP", None, 2.0),
                ("GAP", 33.9401, -118.4081),
                ("TWIN", 33.94014, -118.40805),
                ("TWIN", 33.94014, -118.40805),
                (None, 33.9401, -118.4081),
                ("ZERO", -0.00001, 0.0),
                ("ZERO", -0.00001, None),
                ("IDLE", 5.0, 6.0),
            )
        ],
    ),
    "weather_responses": add_sequence_numbers(
        "response_id",
        [
            make_response(
                [f"2019-01-01T{hour:02d}:00" for hour in range(25)]
                + ["2018-12-31T23:00"],
                0.0,
            ),
            make_response(
                ["2019-01-01T02:00", "2019-01-01T02:45", "2019-01-01T02:00"],
                50.0,
                {"rain": [1.0], "snowfall": None},
            ),
            make_response(
                [
                    "2019-01-01T00:60",
                    "2019-01-01 01:00",
                    "2019-01-01T1:00",
                    None,
                    "2019-02-30T01:00",
                    "2019-01-01T01:00:00",
                ]
            ),
            make_response(
                ["2019-01-01T23:00"],
                lists={"precipitation": [None, 1.0]},
                latitude_deg=33.9401,
            ),
            make_response(
                ["2019-01-01T01:00"],
                latitude_deg=0.00001,
                longitude_deg=-0.0,
                lists={"snowfall": [0.0]},
            ),
            make_response(["2019-01-01T01:00"], latitude_deg=None),
            make_response(
                ["2008-02-29T01:00"], start_date="2008-02-01", end_date="2008-02-29"
            ),
            make_response(
                ["2008-02-28T01:00"], start_date="2008-02-01", end_date="2008-02-28"
            ),
            make_response(
                ["2024-05-01T01:00"], start_date="2024-05-01", end_date="2024-05-31"
            ),
            make_response(["1999-05-01T01:00"], start_date="May 1999"),
            make_response([], start_date="2020-02-01", end_date="2020-02-29"),
            make_response(None, start_date="2020-02-01", end_date="2020-02-29"),
            make_response(
                None, hourly=None, start_date="2024-06-01", end_date="2024-06-30"
            ),
        ],
    ),
    "forum_posts": add_sequence_numbers(
        "arrival_no",
        [
            post("p1"),
            post(
                "p1", content="Edited: the BUS to America", date="2023-08-06 00:00:00"
            ),
            post("p2", title=""),
            post(
                "p2",
                content=' ,"Quoted"\\\r\n line\rbreak ',
                date="2023-08-01 00:00:00",
            ),
            post("p3", content="[deleted]", subreddit="Shared"),
            post("p3", comment_count=0),
            post("p4", subreddit="alphaair"),
            post(
                "p5",
                title="123",
                content="😤 the",
                username="[deleted]",
                date="2023-07-31 23:59:59",
            ),
            post(
                "p6",
                content="Cafe\u0301 CAFÉ don’t ١٢x ½ a_b\u00a0très\u2003la\x85ΟΔΟΙ b good",
                date="2019-13-01 00:00:00",
            ),
            post("p7", content="[removed]", score=None),
            post("p8", content="la la", date="2023-08-02 24:00:00", subreddit="Beta"),
            post("p9", content=None, date=None),
            post(
                "p10",
                content="never barely super good bad good slight barely slight",
                date="2023-08-06 00:00:01",
            ),
        ],
    ),
    "forum_comments": add_sequence_numbers(
        "arrival_no",
        [
            make_comment("c1", username=None),
            make_comment("c1", content=" "),
            make_comment("c2", content="[deleted]", parent_id="c1"),
            make_comment("c2", username="AutoModerator"),
            make_comment("c3", post_id="p3", parent_id="t1_t1_c1"),
            make_comment("c4", post_id="p4", parent_id="c3"),
            make_comment("c5", post_id="gone", parent_id="c5"),
            make_comment("c6", post_id="p7", parent_id="c7"),
            make_comment(
                "c7", post_id="p10", parent_id="t1_c6", content="el vuelo muy malo"
            ),
            make_comment(
                "c8", parent_id="c7", content="x" * 5001 + " y " + "😤" * 4999 + "  \n"
            ),
            make_comment("c9", parent_id=None, content=""),
            make_comment("c10", parent_id="", username=""),
            make_comment("c11", post_id="p8", content="1"),
            *reversed(_COMMENT_CHAIN),
        ],
    ),
    "airline_reviews": add_sequence_numbers(
        "arrival_no",
        [
            review("ann"),
            review("ann", review="Revised", rating=1),
            review("bob", rating=None),
            review("bob"),
            *[review(None)] * 2,
            review("", recommend="Yes", rating=0),
            review("cy", airline="unknown"),
            review("cy", airline="no-forum"),
            review("di", title="[deleted]"),
            review("di", review=""),
            *[
                review("ed", published_date=day)
                for day in (
                    "29th FEBRUARY 2020",
                    "03 may 2019",
                    "2st May 2019",
                    "29th February 2019",
                )
            ],
            *[
                review("ed", published_date=day)
                for day in (
                    "3rd Mar 2019",
                    " 3rd March 2019",
                    "1st May 0000",
                    "last week",
                    "",
                    None,
                )
            ],
        ],
    ),
    "landed_files": add_sequence_numbers("file_id", _FILES),
    "carriers": [
        {
            "code": "AA",
            "description": 'Alpha "Air",\r\nInc.',
            "aliases": ["AlphaAir", "alpha-air", "Alpha Air", "AlphaAir", None],
        },
        {"code": "NA", "description": None, "aliases": ["Shared", "no-forum"]},
        {"code": "07", "description": "", "aliases": ["Shared"]},
        {"code": "B/B", "description": "Beta", "aliases": ["Beta"]},
        {"code": "code", "description": "description", "aliases": None},
    ],
    "airports": add_sequence_numbers(
        "id",
        [
            {"iata_code": "HUB", "name": "Unmeasured", "scheduled_service": 1},
            {"iata_code": "HUB", "name": "Unknown service", "elevation_ft": 0.0},
            {
                "iata_code": "HUB",
                "name": ' Hub, "Main" ',
                "elevation_ft": -5.0,
                "scheduled_service": 0,
                "continent": "NA",
            },
            {
                "iata_code": "HUB",
                "name": "Later",
                "elevation_ft": 5.0,
                "scheduled_service": 0,
            },
            {"name": "No code", "elevation_ft": 5.0},
        ],
    ),
    "lexicon": [
        *[
            word(text, is_stop=True, langs=["en"])
            for text in ("the", "but", "are", "were", "again")
        ],
        word("was", is_stop=True, langs=["en", "de", "en", None]),
        word("very", is_stop=True, boost=0.293),
        word("not", is_stop=True, is_negator=True),
        word("never", is_negator=True, boost=0.1),
        word("super", boost=0.293),
        word("bare", boost=-0.293),
        word("good", valence=1.9),
        word("bad", valence=-2.5, is_negator=True),
        word("slight", valence=0.0, langs=[]),
        word("la", langs=["es", "fr"]),
        word("très", langs=["fr"]),
        word("el", langs=["es"]),
    ],
}
