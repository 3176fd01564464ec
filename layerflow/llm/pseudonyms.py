"""Format-preserving pseudonyms for personal numbers, dates and addresses in text.

Every value is checked first: card numbers by their check digit, bank accounts by
their remainder, dates by the calendar, network addresses by their range. A valid
one is replaced by another valid value of the same format, chosen by a keyed
permutation (a Feistel network), so equal values stay equal across documents and
nobody without the key can tell which was which. Numbers that fail their check are
no personal data and stay.
"""

from __future__ import annotations

import datetime as dt
import re
import secrets
from collections.abc import Iterator
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = dt.date(1900, 1, 1).toordinal()
DAYS = dt.date(2100, 1, 1).toordinal() - FIRST_DAY

EMAIL = re.compile(r"(?<![\w.+%-])([\w.+%-]{1,64})@(?=[\w-]{1,63}(?:\.[\w-]{1,63})+)")
NUMBER = re.compile(
    r"""(?P<date>(?<![\w-])(?:\d{4}-\d\d-\d\d|\d\d?[/.]\d\d?[/.]\d{4})(?![\w-]|\.\d))
    |(?P<address>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d))
    |(?P<phone>\+\d[\d ().-]{6,18}\d(?!\w)|(?<![\w-])(?:\(\d{3}\)[ ]?|\d{3}-)\d{3}-\d{4}(?![\w-]))
    |(?P<insured>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
    |(?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]))
    |(?P<account>(?<!\w)[A-Z]{2}\d\d(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w))
    |(?P<secret>(?<!\w)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?!\w))""",
    re.VERBOSE,
)


class Permutation:
    """A keyed one-to-one map of the numbers below any size onto themselves, without fixed points."""

    def __init__(self, key: str):
        self.key = blake2b(key.encode(), digest_size=32).digest()

    def _noise(self, kind: str, size: int, turn: int, half: int) -> int:
        data = f"{kind}|{size}|{turn}|{half}".encode()
        return int.from_bytes(blake2b(data, key=self.key, digest_size=32).digest(), "little")

    def _feistel(self, x: int, size: int, kind: str, back: bool) -> int:
        left_size = isqrt(size - 1) + 1
        right_size = -(-size // left_size)
        sign = -1 if back else 1
        while True:
            left, right = divmod(x, right_size)
            for turn in range(ROUNDS)[::sign]:
                if turn % 2:
                    right = (right + sign * self._noise(kind, size, turn, left)) % right_size
                else:
                    left = (left + sign * self._noise(kind, size, turn, right)) % left_size
            x = left * right_size + right
            if x < size:  # otherwise walk on along the cycle, which returns below size
                return x

    def __call__(self, x: int, size: int, kind: str) -> int:
        if size < 2:
            return x
        return self._feistel((self._feistel(x, size, kind, False) + 1) % size, size, kind, True)


def _permute_characters(text: str, permute: Permutation, kind: str) -> str:
    """Change letters into letters and digits into digits; everything else stays in place."""
    classes = [next(((low, n) for low, high, n in (("0", "9", 10), ("a", "z", 26), ("A", "Z", 26)) if low <= c <= high), None) for c in text]
    number, size = 0, 1
    for c, found in zip(text, classes, strict=True):
        if found:
            number, size = number * found[1] + ord(c) - ord(found[0]), size * found[1]
    number = permute(number, size, kind)
    out = []
    for c, found in zip(reversed(text), reversed(classes), strict=True):
        if found:
            number, place = divmod(number, found[1])
            c = chr(ord(found[0]) + place)
        out.append(c)
    return "".join(reversed(out))


def _refill(text: str, digits: str) -> str:
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in text)


def _check_digit(digits: str) -> str:
    total = sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(text: str, permute: Permutation) -> str:
    digits = re.sub(r"\D", "", text)
    if _check_digit(digits[:-1]) != digits[-1] or not digits.strip("0"):
        return text
    payload = str(permute(int(digits[:-1]), 10 ** (len(digits) - 1), "card")).zfill(len(digits) - 1)
    return _refill(text, payload + _check_digit(payload))


def _remainder(country_and_check: str, account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account + country_and_check)) % 97


def _account(text: str, permute: Permutation) -> str:
    plain = text.replace(" ", "")
    if _remainder(plain[:4], plain[4:]) != 1:
        return text
    account = _permute_characters(plain[4:], permute, "account")
    check = 98 - _remainder(plain[:2] + "00", account)
    left = iter(f"{plain[:2]}{check:02d}{account}")
    return "".join(c if c == " " else next(left) for c in text)


def _date(text: str, permute: Permutation) -> str:
    a, mark, b, _, c = re.split(r"([-/.])", text)
    orders = ((0, 1, 2),) if mark == "-" else ((2, 1, 0), (2, 0, 1))  # day before month where both fit
    for order in orders:
        parts = [int((a, b, c)[i]) for i in order]
        try:
            day = dt.date(*parts).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if 0 <= day < DAYS:
            new = dt.date.fromordinal(FIRST_DAY + permute(day, DAYS, "date"))
            values = dict(zip(order, (new.year, new.month, new.day), strict=True))
            return mark.join(str(values[i]).zfill(len(x)) for i, x in enumerate((a, b, c)))
    return text


def _address(text: str, permute: Permutation) -> str:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return text
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 2**32, "address").to_bytes(4, "big")))


def _phone(text: str, permute: Permutation) -> str:
    head = re.match(r"\+\d{1,3}(?=\D)|\+\d|", text).group()
    return head + _permute_characters(text[len(head) :], permute, "phone")


def _insured(text: str, permute: Permutation) -> str:
    digits = text.replace("-", "")

    def valid(x: str) -> bool:
        return x[:3] not in ("000", "666") and x[0] != "9" and x[3:5] != "00" and x[5:] != "0000"

    if not valid(digits):
        return text
    new = digits
    while new == digits or not valid(new):
        new = str(permute(int(new), 10**9, "insured")).zfill(9)
    return _refill(text, new)


def _secret(text: str, permute: Permutation) -> str:
    new = f"{permute(int(text, 16), 16 ** len(text), 'secret'):0{len(text)}x}"
    return new.upper() if text.upper() == text else new


_KINDS = {"date": _date, "address": _address, "phone": _phone, "insured": _insured, "card": _card, "account": _account, "secret": _secret}


def pseudonymise(text: str, permute: Permutation) -> str:
    """``text`` with every valid personal value replaced by its pseudonym."""
    if "@" in text:
        text = EMAIL.sub(lambda m: _permute_characters(m[1], permute, "email") + "@", text)
    return NUMBER.sub(lambda m: _KINDS[m.lastgroup](m[0], permute), text)


def replace_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with the personal values in ``text`` pseudonymised; all else stays, also the order of words.

    Covered are e-mail names, phone, card, bank account and social insurance numbers,
    network addresses, dates from 1900 to 2099 and hexadecimal secrets. Texts without a
    digit or ``@`` pass unread; NULL stays NULL. Rows are independent, so repeated rows,
    ties and missing ids don't matter.

    Whoever knows ``key`` can undo the pseudonyms. Without one, a key is drawn that nobody
    learns: equal values then stay linked within this call, but not with those of another.
    """
    key = key or secrets.token_hex(32)

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permute = Permutation(key)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at)
            may_hold = pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False)
            new = [pseudonymise(text, permute) for text in texts.filter(may_hold).to_pylist()]
            texts = pc.replace_with_mask(texts, may_hold, pa.array(new, texts.type))
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(replaced, docs.schema)


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its personal values replaced, and whether that changed its text."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", F.xxhash64("text").alias("before"))
    return replace_personal_data(docs).select("doc_id", "text", (F.xxhash64("text") != F.col("before")).alias("changed"))
