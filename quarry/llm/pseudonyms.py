"""Pseudonyms for personal numbers and dates in texts.

A number that passes the checks of its kind is replaced by another valid one
of the same kind, written in the same way. The replacement is a keyed
permutation (a Feistel network), so equal values stay equal in all documents
and two values never become one."""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from quarry.llm.words import slices
from quarry.sources.tables import read_table

ROUNDS = 10
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

PATTERN = re.compile(r"""(?<![\w.+-])(?=[+(\dA-Z])(?:
    (?P<iban>[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)
  | (?P<date>\d{4}-\d{2}-\d{2} | \d{1,2}\.\d{1,2}\.\d{4} | \d{1,2}/\d{1,2}/\d{4})
  | (?P<ip>\d{1,3}(?:\.\d{1,3}){3})
  | (?P<ssn>\d{3}-\d{2}-\d{4})
  | (?P<phone>(?:\+?1[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4})
  | (?P<card>\d(?:[ -]?\d){12,18})
)(?(date)(?!(?!T\d\d)[\w-]|\.\d)|(?![\w-]|\.\d))""", re.X)


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A permutation of 0 ... size-1 that depends on ``key`` and ``kind``."""
    base = 1
    while base * base < size:
        base *= 2
    while True:
        left, right = divmod(value, base)
        for turn in range(ROUNDS):
            mixed = blake2b(f"{kind}:{size}:{turn}:{right}".encode(), key=key, digest_size=8).digest()
            left, right = right, (left + int.from_bytes(mixed)) % base
        value = left * base + right
        if value < size:
            return value


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def _fill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in shape)


def luhn_digit(digits: str) -> str:
    """The check digit that goes after ``digits``."""
    doubled = (int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits)))
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = _digits(text)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    n = len(digits) - 2
    body = digits[0] + str(permute(int(digits[1:-1]), 10**n, key, "card" + digits[0])).zfill(n)
    return _fill(text, body + luhn_digit(body))


def _unassigned_phone(area: int, exchange: int, line: int, key: bytes) -> str:
    """Another of the numbers whose area or exchange is below 200, which the
    numbering plan does not assign."""
    rank = area * 1000 + exchange if area < 200 else 200_000 + (area - 200) * 200 + exchange
    rank, line = divmod(permute(rank * 10_000 + line, 3_600_000_000, key, "unassigned phone"), 10_000)
    area, exchange = divmod(rank, 1000) if rank < 200_000 else (200 + (rank - 200_000) // 200, rank % 200)
    return f"{area:03}{exchange:03}{line:04}"


def _phone(text: str, key: bytes) -> str | None:
    digits = _digits(text)
    country, area, exchange, line = digits[:-10], int(digits[-10:-7]), int(digits[-7:-4]), int(digits[-4:])
    if area < 200 or exchange < 200:
        return _fill(text, country + _unassigned_phone(area, exchange, line, key))
    rest, line = divmod(permute(((area - 200) * 800 + exchange - 200) * 10_000 + line, 6_400_000_000, key, "phone"), 10_000)
    return _fill(text, f"{country}{rest // 800 + 200}{rest % 800 + 200}{line:04}")


def _ssn(text: str, key: bytes) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    rank = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(permute(rank, 898 * 99 * 9999, key, "ssn"), 9999)
    area = rest // 99 + 1
    return f"{area + (area >= 666):03}-{rest % 99 + 1:02}-{serial + 1:04}"


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in text.split(".")):
        return None
    return ".".join(map(str, permute(int.from_bytes(parts), 2**32, key, "ip").to_bytes(4)))


def _date(text: str, key: bytes) -> str | None:
    a, b, c = map(int, re.split(r"[-./]", text))
    year, month, day = (a, b, c) if "-" in text else (c, b, a) if "." in text else (c, a, b)
    try:
        rank = date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= rank <= LAST_DAY - FIRST_DAY:
        return None
    new = date.fromordinal(permute(rank, LAST_DAY - FIRST_DAY + 1, key, "date") + FIRST_DAY)
    wide = 2 if re.match(r"0|\d\d[./]\d\d", text) else 1
    shape = {"-": "{y}-{m:02}-{d:02}", ".": "{d:0{w}}.{m:0{w}}.{y}", "/": "{m:0{w}}/{d:0{w}}/{y}"}
    return shape[re.search(r"[-./]", text)[0]].format(y=new.year, m=new.month, d=new.day, w=wide)


def _iban_rest(country: str, account: str) -> int:
    return int("".join(str(int(c, 36)) for c in f"{account}{country}00")) % 97


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    digits = _digits(account)
    if 98 - _iban_rest(country, account) != int(check) or not digits:
        return None
    account = _fill(account, str(permute(int(digits), 10 ** len(digits), key, "iban" + country)).zfill(len(digits)))
    new = iter(f"{country}{98 - _iban_rest(country, account):02}{account}")
    return "".join(c if c == " " else next(new) for c in text)


KINDS: dict[str, Callable[[str, bytes], str | None]] = {
    "iban": _iban, "date": _date, "ip": _ip, "ssn": _ssn, "phone": _phone, "card": _card}


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """What stands for ``text``; null if it is not valid for its kind."""
    return KINDS[kind](text, key)


def _card_runs(text: str) -> Iterator[tuple[int, int]]:
    """Where a card number may stand in a run of digit groups, longest first
    from each begin. Begins after a space are left to the next search."""
    groups = [m.span() for m in re.finditer(r"\d+", text)]
    for i, (begin, _) in enumerate(groups):
        if i == 0 or text[begin - 1] == "-":
            for _, end in reversed(groups[i:]):
                if 13 <= len(_digits(text[begin:end])) <= 19:
                    yield begin, end


def replace_values(text: str, key: bytes) -> tuple[str, list[str]]:
    """``text`` with pseudonyms, and the kinds of values replaced, in order."""
    kinds, parts, done, at = [], [], 0, 0
    while match := PATTERN.search(text, at):
        kind, at = match.lastgroup, match.start() + 1
        for begin, end in _card_runs(match[0]) if kind == "card" else [(0, len(match[0]))]:
            if (new := pseudonym(kind, match[0][begin:end], key)) is not None:
                parts += [text[done:match.start() + begin], new]
                done = at = match.start() + end
                kinds.append(kind)
                break
    return "".join([*parts, text[done:]]), kinds


def _replaced(batches: Iterator[pa.RecordBatch], key: bytes) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 8 << 20):
        found = [(None, []) if t is None else replace_values(t, key) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.list_(pa.string()))],
            names=[*batch.schema.names, "replaced"])


def pseudonymize(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and ``replaced``, the kinds of the
    values replaced (iban, date, ip, ssn, phone, card), in order.

    Dates with slashes have the month first, those with points the day.
    ``key`` decides the pseudonyms; without one, a new one is drawn, and they
    can't be linked to those of another call. Null texts stay null. Other
    columns are kept; one that is named ``replaced`` is replaced."""
    key = key or secrets.token_bytes(32)
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", "replaced")], "text")
    schema = StructType([*kept.schema, StructField("replaced", ArrayType(StringType()))])
    return kept.mapInArrow(lambda batches: _replaced(batches, key), schema)


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` with pseudonyms for personal numbers and dates."""
    return pseudonymize(read_table(spark, root, "documents"))
