"""A small dataset of edge-case values.

All data here, including the malformed CSV lines, is synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.support import HEADER, make_record

MONTHS = ["", "007", "2023/01: a=b%20", "20230228", "20230228-trial", "7", "é{1}*"]
USERS = [
    None,
    "",
    "007",
    "7",
    "u1",
    "U1",
    " u1",
    "NA",
    "\xe9",
    "e\u0301",
    "\U0001d11e",
    "\uffee",
]
PACKAGES = [
    None,
    "",
    "a",
    "A",
    "a ",
    "b,c",
    'd"e',
    "f\ng",
    "h\ri\r\n",
    "#x",
    "\\",
    "x" * 1500,
]
CODES = [
    None,
    "",
    "T2",
    "XT27",
    "t204",
    "T201",
    "T201 ",
    "T202",
    "T101",
    "Ｔ２０２",
    "T103|T209",
]
HASHES = [None, "", "a", "h1", "h2", "h3", "h4", "h5", "h6", "null"]
LABELS = [None, "", "Puzzle", "Cards, tiles", "益智", " padded "]
USAGE_COUNTS = [
    None,
    "",
    "0",
    "008",
    "3",
    "12",
    " 7",
    "7\n",
    "3.0",
    "-1",
    "many",
    "9" * 9,
    "9" * 22,
    "٣",
]
ACTIVE_FLAGS = [True, True, False, None]

SPECIAL_CHARS_SHARD_NAME = "_bare[1]:100%+é.csv_5"
SHARDS = {
    "plain.csv_1": [
        "",
        HEADER,
        "u1,a,true,Puzzle,T201,1,h1",
        "u1,a,TRUE,Social,T101,1,h1",
        HEADER,
        'u2,"b,c",1.0,"say ""hi""",T202,"",h2',
        "u3,a,1",
        " ",
        ",,,,,,",
        "u4,a,true,Puzzle,T201,1,h1,extra",
        'u5,"open,true,Puzzle,T201,1,h1',
        'u6,in"side,true,Puzzle,T201,1,h1',
        'u7,"a"b,true,Puzzle,T201,1,h1',
        '"NA",N/A,yes,null,"T2",NaN,nan',
        "\ufeffu8, a, 1,Puzzle,T201,1,h1",
        'u9,"' + 'long ""one"", ' * 2000 + '",0,Puzzle,T201,1,h9',
    ],
    "re ordered (2).csv_2": [
        '"appHash",tdid,channel,type_code,tdid,pkgName,is_active',
        "h1,u1,web,T202,other,a,0",
        "h3,007,web,T201,other,c,-0.0",
        "h3,7,web,T201,other,c,1e0",
    ],
    "misspelled.csv_3": ["tdid,pkgname,type_code", "u1,a,T201", "u10,a,T201,surplus"],
    "header only.csv_4": [HEADER],
    SPECIAL_CHARS_SHARD_NAME: [
        "u1,a,false,Social,T101,0,h1",
        "u2,d,2,Puzzle,T201,0,",
        ",e,true,Puzzle,T201,0,h5",
    ],
    "nested/bare.csv_6": [
        "\ufeffu1,a,FALSE,Puzzle,T201,0,h1",
        "",
        "u11,f,t,Puzzle,XT27,0,h6",
    ],
    "narrow.csv_7": ["u1,a,true,Puzzle,T201,1", "u1,a,true,Puzzle,T201,1,h1"],
    "broken.csv_8": ['"u1,a', "u1,a,true,Puzzle,T201,1,h1", 'x"'],
    "blank.csv_9": ["", ""],
    "unlisted.csv_10": ["u1,a,true,Puzzle,T201,1,h1", "short"],
    "unlisted blank.csv_11": [""],
}
SHARD_LISTS = {
    "": (["misspelled.csv_3"], []),
    "007": (
        ["re ordered (2).csv_2", "plain.csv_1"],
        ["nested/bare.csv_6", SPECIAL_CHARS_SHARD_NAME],
    ),
    "2023/01": (
        ["plain.csv_1"],
        [SPECIAL_CHARS_SHARD_NAME, "plain.csv_1", SPECIAL_CHARS_SHARD_NAME],
    ),
    "7": (["header only.csv_4"], []),
    "absent": (["plain.csv_1"], ["nowhere.csv_0"]),
    "blank": (["blank.csv_9"], []),
    "broken": (["broken.csv_8"], ["nested/bare.csv_6"]),
    "narrow": ([], ["narrow.csv_7"]),
    "narrow header": (["narrow.csv_7"], []),
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "app_usage": _usage(rng),
        "late_usage": _generate_late_usage(rng),
        "shard_lines": _generate_shard_lines(rng),
        "shard_manifest": [
            (date, path, has_header, 10 * position - 5)
            for date, path_lists in SHARD_LISTS.items()
            for has_header, paths in zip((True, False), path_lists)
            for position, path in enumerate(paths)
        ],
    }


def _random_record(rng: random.Random, months: list[str]) -> tuple:
    user = "shared" if rng.random() < 1 / 3 else rng.choice(USERS)
    value_pools = (PACKAGES, ACTIVE_FLAGS, LABELS, CODES, USAGE_COUNTS, HASHES, months)
    return (user, *map(rng.choice, value_pools))


def _usage(rng: random.Random) -> list[tuple]:
    records = [_random_record(rng, MONTHS) for _ in range(900)]
    records += rng.sample(records, 100)
    records += [
        make_record("20230228", "no hashes", "a", app_hash=None),
        make_record("7", "no games", "chat", code="T101"),
        make_record("7", "u1", "never played", active=False),
        make_record("7", None, "no known user"),
        make_record("7", "u1", "no hash", app_hash=None),
        *(make_record("3 no games", user, "chat", code="T101") for user in USERS[:8]),
    ]
    seq_numbers = rng.sample(range(-5000, 5000), len(records))
    return [(seq * 10**12, *fields) for seq, fields in zip(seq_numbers, records)]


def _generate_late_usage(rng: random.Random) -> list[tuple]:
    midnight = datetime(2023, 3, 26)
    rows = [
        (
            seq,
            *_random_record(rng, ["", "7", "new"]),
            midnight + timedelta(minutes=seq * 20),
        )
        for seq in range(-75, 75)
    ]
    rows.append(
        (100, *make_record("no users", None, "a"), midnight - timedelta(microseconds=1))
    )
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows


def _generate_shard_lines(rng: random.Random) -> list[tuple]:
    rows = [
        (path, 7 * index - 20, line)
        for path, lines in SHARDS.items()
        for index, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows
