"""Small edge-case tables. All lines, including the malformed ones, are synthetic test data."""

from datetime import UTC, datetime, timedelta
from ipaddress import IPv4Address
from itertools import product
from random import Random

from tests.support import log_line, range_line

MAX_IPV4_ADDRESS = 2**32 - 1
SLICE = 2**32 // 10
GATEWAY = 0x0A000005

# The last two strings sort in opposite orders in UTF-8 and UTF-16.
EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    'say "hi", twice',
    "back\\slash",
    "tab\tinside",
    "\t",
    "nul\x00inside",
    "next\N{NEXT LINE}line\N{LINE SEPARATOR}",
    "\N{BYTE ORDER MARK}marked",
    "É İ ß Upper",
    "e\N{COMBINING ACUTE ACCENT}",
    "word " * 900,
    "\N{HALFWIDTH KATAKANA LETTER A}",
    "\N{ROCKET}",
]
EDGE_CASE_NAMES = [
    "plain.txt",
    "007",
    "_hidden",
    ".dot",
    "a b+c%20d",
    "größe:*[1],x",
    "k=v",
    "PLAIN.TXT",
]
EDGE_CASE_INTEGERS = [
    *("7", "+7", "007", "-0", "-9", "-10", "9", "10", "0" * 30 + "1"),
    *(str(2**63 - 1), str(-(2**63)), str(2**63 - 2), str(2**53 + 1)),
]
INVALID_INTEGERS = [
    " 7",
    "7 ",
    "7.0",
    "1e3",
    "٧",
    "+",
    "-",
    "+-1",
    str(2**63),
    "7\N{NEXT LINE}",
    "",
]
EDGE_CASE_CLIENTS = [
    *(
        "0a000005",
        "A000005",
        "12345678",
        "010.000.000.005",
        "0.0.0.0",
        "255.255.255.255",
    ),
    *(
        "256.1.1.1",
        "1.2.3",
        "1.2.3.4.5",
        "1.2.3.",
        "1.2.3.0004",
        "1.2.3.4:80",
        "::1",
        "１.2.3.4",
    ),
    *(
        "host.example",
        "0a00000g",
        "123456",
        "123456789",
        "+1.2.3.4",
        "1.2.3.4\N{NEXT LINE}",
    ),
    *("\N{ROCKET}" * 7, "\N{ROCKET}" * 15, "x" * 16, "1.2.3.4\t"),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "29/Feb/2024:23:59:59 -1459",
        "29/Feb/2023:00:00:00 +0000",
        "31/Apr/2024:00:00:00 +0000",
    ),
    *(
        "01/Jan/1970:00:00:00 +0530",
        "31/Dec/1969:23:59:59 +0000",
        "31/Dec/2999:23:59:59 -0800",
    ),
    *(
        "01/Jan/3000:00:00:00 +0000",
        "01/MAR/2024:00:00:00 +0000",
        "01/Mar/2024:24:00:00 +0000",
    ),
    *(
        "01/Mar/2024:00:00:60 +0000",
        "01/Mar/2024:00:00:00 +1500",
        "1/Mar/2024:00:00:00 +0000",
    ),
    *(
        "00/Mar/2024:00:00:00 +0000",
        "x] [01/Mar/2024:00:00:00 +0000",
        "01/Mar/2024:00:10:00 -0030",
    ),
]
EDGE_CASE_RESPONSES = [
    "404 -",
    "500 999999999999 ",
    '200 9999999999999 " 400 5',
    "20 1",
    "399 7x",
]
EDGE_CASE_RANGE_KEYS = [
    *(
        "10.0.0.0:10.0.0.255",
        "A000000:10.0.0.9",
        "0A000001:0A0000FE",
        "0a0000ff:0a000000",
    ),
    *(
        "1.1.1.2:1.1.1.1",
        "0a000005;",
        "0A000005;",
        "a000005;",
        "0a000005",
        "0a000005:",
        ":",
        ";",
    ),
    *(
        "zz:0a000005",
        "0a000005:zz;",
        "a:b:c",
        "a:b:c;",
        " 0a000000:0a0000ff",
        "# comment",
    ),
    *("00000000:19999999:00000000:30000000", "00000001:00000002:00000009:00000003"),
    "10.0.0.5 a log line among the ranges",
]


def _with_ids(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Prepend a unique ID to each row. IDs are non-contiguous, unordered and may be negative."""
    ids = rng.sample(range(-5 * len(rows), 5 * len(rows)), len(rows))
    return [(line_id, *row) for line_id, row in zip(ids, rows)]


def _ranges(rng: Random) -> list[tuple[int, int, str]]:
    bounds = [
        (0, 0),
        (MAX_IPV4_ADDRESS, MAX_IPV4_ADDRESS),
        (0, SLICE),
        (SLICE, SLICE + 1),
        (SLICE + 1, 3 * SLICE + 1),
    ]
    bounds += [
        (2**31 - 1, MAX_IPV4_ADDRESS),
        (100, 199),
        (200, 299),
        (150, 249),
        (100, 249),
        (301, 310),
    ]
    bounds += [(0x70000000 - 3 * step, 0x70000000 + 5 * step) for step in range(40)]
    for _ in range(60):
        begin = 0x60000000 + rng.randrange(3000)
        bounds.append((begin, begin + rng.randrange(2 ** rng.randrange(1, 9))))
    names = [
        "Net",
        "net",
        "Net ",
        *EDGE_CASE_TEXTS,
        *(f"net {number}" for number in range(60)),
    ]
    named_ranges = [
        (*pair, rng.choice(names) if rng.random() < 0.7 else "big") for pair in bounds
    ]
    adjacent_ranges = [
        (begin, begin + 8, f"lone {begin % 5}")
        for begin in range(5 << 28, 0x50000048, 9)
    ]
    return named_ranges + adjacent_ranges + [(0x0A000100, 0x0A000180, "copied")] * 140


def _log_lines(rng: Random, ranges: list[tuple[int, int, str]]) -> list[str | None]:
    start = datetime(2024, 2, 28, 22)
    edges = sorted(
        {edge for begin, end, _ in ranges for edge in (begin - 1, begin, end, end + 1)}
    )
    clients = rng.sample([edge for edge in edges if 0 <= edge <= MAX_IPV4_ADDRESS], 90)
    clients += [0, MAX_IPV4_ADDRESS, SLICE, SLICE + 1, 0x0A000181, 0x0A000180] + [
        GATEWAY
    ] * 80
    lines = [
        log_line(client, start + timedelta(minutes=rng.randrange(3000)))
        for client in clients
    ]
    lines += [
        log_line(150, start + timedelta(seconds=offset))
        for offset in (0, 1800, 3600, 5401, 5401)
    ]
    lines += [f"{client} - rest" for client in EDGE_CASE_CLIENTS]
    lines += [
        f'10.0.0.5 - - [{timestamp}] "GET /" 200 1'
        for timestamp in EDGE_CASE_TIMESTAMPS
    ]
    lines += [
        f'10.0.0.5 - - [01/Mar/2024:00:00:00 +0000] "GET /" {response}'
        for response in EDGE_CASE_RESPONSES
    ]
    lines += [f"10.0.0.5 {text}" for text in EDGE_CASE_TEXTS] + EDGE_CASE_TEXTS
    return [
        *lines,
        None,
        "10.0.0.5",
        "0a000005;\tpoint",
        "0a000000:0a000007\tin the log",
    ]


def _match_archive(rng: Random) -> list[tuple[str, str, str | None]]:
    addresses = [
        "9.0.0.1",
        "10.0.0.1",
        "010.0.0.1",
        "0a000001",
        "",
        str(IPv4Address(MAX_IPV4_ADDRESS)),
    ]
    field_choices = [
        addresses,
        addresses,
        addresses,
        EDGE_CASE_TEXTS[:-3],
        EDGE_CASE_TEXTS,
    ]
    lines = [
        "\t".join(map(rng.choice, field_choices[: rng.randint(1, 5)]))
        for _ in range(150)
    ]
    file_names = ["part-00000", "part-7"] * 5 + [
        "part-",
        "part-1.tmp",
        "part-٧",
        "_history",
        "notes",
    ]
    return [
        (rng.choice(EDGE_CASE_NAMES[2:6]), rng.choice(file_names), line)
        for line in [*lines, None]
    ]


def _sorted_run() -> list[tuple[int, str, str, str]]:
    addresses = enumerate(map(IPv4Address, range(90, 330, 10)))
    return [
        (1000 + n, "sliced", f"part-{n // 6}", f"{address}\tx")
        for n, address in addresses
    ]


def _text_records(rng: Random) -> list[tuple[str, str | None]]:
    keys = EDGE_CASE_INTEGERS + INVALID_INTEGERS + ["7"] * 12 + EDGE_CASE_TEXTS[-2:]
    lines = [f"{rng.choice(keys)}\t{rng.choice(EDGE_CASE_TEXTS)}" for _ in range(260)]
    records = [
        (rng.choice(EDGE_CASE_NAMES + ["long"] * 8), line)
        for line in [*lines, *EDGE_CASE_TEXTS, None]
    ]
    return [*records, ("marked", "\N{BYTE ORDER MARK}first\tline")]


def _number_pairs(rng: Random) -> list[tuple[str, str | None]]:
    edge_case_lines = map("\t".join, product(EDGE_CASE_INTEGERS, repeat=2))
    pairs = [(rng.choice(EDGE_CASE_NAMES), line) for line in edge_case_lines]
    pairs += [("negative", f"{key}\t{-rng.randrange(1, 99)}") for key in range(-45, 45)]
    return pairs + [
        ("bad", line) for line in (None, "", "1", "1\t", "1\t2\t3", "1\t 2", "5\t5")
    ]


def _item_records(rng: Random) -> list[tuple[str | None, str | None]]:
    measures = [
        "-0",
        ".5",
        "0.50",
        "-.5",
        "-0.51",
        "12kg",
        "n/a",
        "+3",
        "1e3",
        "",
        "-",
        ".",
        "5.",
    ]
    measures += [
        "9" * 45,
        "9" * 44 + "8",
        "-" + "9" * 45,
        "0." + "0" * 44 + "1",
        "-10",
        "-9.9",
    ]
    numbers = [
        *map(str, range(-7, 14)),
        "007",
        str(2**63),
        "no5",
        "",
        "x\v4",
        "x\f-3",
        "+4",
    ]
    keys = [f"bin 7 {number}" for number in numbers] * 2
    for _ in range(120):
        field_choices = [
            ("bin", "Bin", "étagère", ""),
            ("7", "07", "35", "", "-2"),
            measures,
            numbers,
        ]
        keys.append(" ".join(map(rng.choice, field_choices[: rng.randint(1, 4)])))
    keys += [None, "", " ", "12", "-3", "a", "\N{ROCKET}\N{ROCKET} \N{ROCKET}7 1"]
    texts = [
        None,
        "Unit 7 of x",
        "7 first",
        "a -012b 9",
        "a\t5",
        f"a {2**64}",
        *EDGE_CASE_TEXTS,
    ]
    return [(key, rng.choice(texts)) for key in keys] + [("bin 7 3", "Unit 3")] * 30


def _feed(
    rng: Random, n_hot_rows: int, extra_key: str
) -> list[tuple[str | None, str | None]]:
    keys = [
        None,
        "",
        "k",
        "K",
        "k ",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        *map(str, range(30)),
    ]
    texts = [
        None,
        "a\tb\tc",
        "a\tb\tc",
        "a\tb",
        *EDGE_CASE_TEXTS[:-3],
        *EDGE_CASE_TEXTS[-2:],
    ]
    join_keys = (
        [rng.choice(keys) for _ in range(45)] + ["hot"] * n_hot_rows + [extra_key] * 14
    )
    shared_rows = [("same", "x"), ("same", "x"), ("same", None)]
    return (
        [(key, rng.choice(texts)) for key in join_keys]
        + shared_rows
        + [(None, None)] * 2
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = Random(7)
    ranges = _ranges(rng)
    range_lines = [range_line(*ip_range) for ip_range in ranges] + [
        None,
        "",
        "0b000000:0b0000ff",
    ]
    range_lines += [f"{key}\todd key" for key in EDGE_CASE_RANGE_KEYS]
    update_lines = [
        range_line(*rng.choice(ranges[:40])[:2], rng.choice("xy")) for _ in range(60)
    ]
    update_lines += [
        range_line(100, 199, f"claim {number % 9}") for number in range(30)
    ]
    received_times = [
        None,
        *(datetime(2024, 3, day, tzinfo=UTC) for day in range(1, 9)),
    ]
    return {
        "access_log": _with_ids(
            rng,
            [
                (
                    rng.choice("aabé"),
                    rng.choice(EDGE_CASE_NAMES),
                    rng.choice(received_times),
                    line,
                )
                for line in _log_lines(rng, ranges)
            ]
            + [("silent", "errors.log", None, "no request")],
        ),
        "range_lines": _with_ids(rng, [("ranges.txt", line) for line in range_lines]),
        "range_updates": [
            (rng.randint(-1, 2), line) for line in update_lines + range_lines[-25:]
        ],
        "watched_ranges": [
            (line,) for line in range_lines[:12] * 2 + range_lines[-25:]
        ],
        "known_networks": [
            *[("big", "Owner", "hosting")] * 2,
            *[
                ("Net", None, "mobile"),
                ("Net", "Other", None),
                ("", "Nobody", "business"),
            ],
            *[("NET", "Wrong case", "mobile"), (None, "No name", "mobile")],
        ],
        "match_archive": _with_ids(rng, _match_archive(rng)),
        "text_records": _with_ids(rng, _text_records(rng)),
        "number_pairs": _with_ids(rng, _number_pairs(rng)),
        "item_records": _item_records(rng),
        "feed_a": _feed(rng, 25, "only a"),
        "feed_b": _feed(rng, 3, "b and c"),
        "feed_c": _feed(rng, 2, "b and c"),
        "legacy_archive": _with_ids(rng, _match_archive(rng)[:40]) + _sorted_run(),
    }
