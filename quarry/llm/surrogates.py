"""Personal data replaced by keyed surrogates of the same type and format.

One person, number or address gets the same surrogate wherever it stands, whatever its
format or case; two different ones never share a surrogate, and no surrogate equals a
value that the documents hold, unless they hold over a hundredth of a format's numbers.
"""

from __future__ import annotations

import hashlib
import hmac
import re

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from quarry.llm.arrow_text import stored, text_function

#: Titles before a name, with the gender they tell.
TITLES = {"Mr": "m", "Mister": "m", "Herr": "m", "Señor": "m", "Monsieur": "m", "Господин": "m", "Κύριος": "m",
          "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Señora": "f", "Madame": "f", "Госпожа": "f", "Κυρία": "f"}
#: By script: syllables, and the endings of feminine, masculine and family names.
SYLLABLES = {
    "latin": (["ba", "de", "fi", "go", "ka", "le", "mi", "no", "pe", "ra", "si", "to", "va", "we", "zo", "lu"], {"f": "na", "m": "ron", "s": "sten"}),
    "cyrillic": (["ба", "де", "ви", "го", "ка", "ле", "ми", "но", "пе", "ра", "си", "то", "ва", "зе", "жо", "лу"], {"f": "на", "m": "рон", "s": "дов"}),
    "greek": (["βα", "δε", "φι", "γο", "κα", "λε", "μι", "νο", "πε", "ρα", "σι", "το", "ζα", "θε", "χο", "λυ"], {"f": "να", "m": "ρων", "s": "δης"}),
}
#: Telephone country codes of one and of two digits; all others have three.
SHORT_CODES = ["1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49", "51", "52", "53", "54", "55",
               "56", "57", "58", "60", "61", "62", "63", "64", "65", "66", "81", "82", "84", "86", "90", "91", "92", "93", "94", "95", "98"]
#: Share of a format's numbers above which its surrogates may equal real ones.
CROWDED = 0.01
_NUMBERS = re.compile(r"""(?<![\w.+])(?:
    (?P<ip>(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}) |
    (?P<account>\d(?:[ -]?\d){12,18}) |
    (?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4} | \(\d{3}\)[ ]?\d{3}[ .-]\d{4} | \d{3}[.-]\d{3}[.-]\d{4}) |
    (?P<social>\d{3}-\d{2}-\d{4})
    )(?![\w]|\.\d)""", re.VERBOSE | re.ASCII)
_DIGIT = re.compile("[0-9]")
_USER = re.compile(r"[\w.+%-]{1,64}\Z")
_DOMAIN = re.compile(r"[\w-]+(?:\.[\w-]+)+")
_TITLED = re.compile(rf"\b({'|'.join(TITLES)})\b\.?[ ]([^\W\d_a-zà-ÿ][^\W\d_]+)(?:[ ]([^\W\d_a-zà-ÿ][^\W\d_]+))?")
_FOUND = "array<struct<kind: string, value: string, start: int, stop: int>>"


def _script(word: str) -> str:
    return "cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "greek" if "Ͱ" <= word[0] <= "Ͽ" else "latin"


def find_personal(text: str) -> list[tuple[str, str, int, int]]:
    """Kind, canonical value, start and end of all personal data in a text, in order, without overlaps.

    Found are e-mail addresses, telephone, account and social security numbers, network
    addresses, and names after one of the titles in ``TITLES``; a name found once is also found
    without its title, one that never follows a title is not.
    """
    found = []
    at = text.find("@")
    while at >= 0:
        user, domain = _USER.search(text, max(0, at - 64), at), _DOMAIN.match(text, at + 1)
        if user and domain:
            found.append(("email", (user[0] + "@" + domain[0]).lower(), user.start(), domain.end()))
        at = text.find("@", at + 1)
    if _DIGIT.search(text):
        for m in _NUMBERS.finditer(text):
            digits = m[0] if m.lastgroup == "ip" else re.sub(r"\D", "", m[0])
            found.append((m.lastgroup, digits, m.start(), m.end()))
    names = {}
    for m in _TITLED.finditer(text):
        given, family = (m[2], m[3]) if m[3] else (None, m[2])
        names[family] = "s"
        if given:
            names[given] = TITLES[m[1]]
    if names:
        for m in re.finditer(rf"\b(?:{'|'.join(map(re.escape, names))})\b", text):
            found.append((f"name-{names[m[0]]}-{_script(m[0])}", m[0].lower(), m.start(), m.end()))
    kept, end = [], 0
    for entity in sorted(found, key=lambda e: (e[2], -e[3])):
        if entity[2] >= end:
            kept.append(entity)
            end = entity[3]
    return kept


def _checked(digits: list[int]) -> int:
    """The sum that card numbers make divisible by ten."""
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))


def _mixed(value: int, base: int, width: int, key: bytes) -> int:
    """Another number of ``width`` places in ``base``: a keyed permutation without fixed points.

    Both halves are shifted in turn by what the key makes of the other, one is added, and the
    shifts are taken back.
    """
    high, low = base ** (width - width // 2), base ** (width // 2)
    left, right = divmod(value, low)
    shift = lambda i, half, size: int.from_bytes(hmac.new(key, f"{i},{width},{half}".encode(), hashlib.sha256).digest()[:16], "big") % size
    for i in range(4):
        left = (left + shift(2 * i, right, high)) % high
        right = (right + shift(2 * i + 1, left, low)) % low
    left, right = divmod((left * low + right + 1) % (high * low), low)
    for i in reversed(range(4)):
        right = (right - shift(2 * i + 1, left, low)) % low
        left = (left - shift(2 * i, right, high)) % high
    return left * low + right


def number_format(kind: str, value: str) -> tuple[str, int, int]:
    """What a number's surrogate keeps, and the base and number of the places that change.

    Telephone numbers keep their country code, accounts their check sum, and network
    addresses the parts 0 and 255.
    """
    if kind == "ip":
        fixed = ".".join(part if part in ("0", "255") else "*" for part in value.split("."))
        return fixed, 254, fixed.count("*")
    if kind == "phone":
        code = next((n for n in (1, 2) if value[:n] in SHORT_CODES), 3)
        return value[:code], 10, len(value) - code
    if kind == "account":
        return str(_checked([int(d) for d in value]) % 10), 10, len(value) - 1
    return "", 10, len(value)


def _other_number(kind: str, value: str, key: bytes) -> str:
    kept, base, width = number_format(kind, value)
    if not width:
        return value
    if kind == "ip":
        number = 0
        for part, place in zip(value.split("."), kept.split(".")):
            number = number * 254 + int(part) - 1 if place == "*" else number
        number, parts = _mixed(number, base, width, key), []
        for place in reversed(kept.split(".")):
            if place == "*":
                number, part = divmod(number, 254)
                place = str(part + 1)
            parts.append(place)
        return ".".join(reversed(parts))
    if kind == "account":
        made = f"{_mixed(int(value[:-1]), base, width, key):0{width}d}"
        return made + str((int(kept) - _checked([int(d) for d in made + "0"])) % 10)
    return value[:len(value) - width] + f"{_mixed(int(value[-width:]), base, width, key):0{width}d}"


def surrogate(kind: str, value: str, attempt: int, key: bytes) -> str:
    """The surrogate of a canonical value; another attempt gives another one.

    Numbers of one format have distinct surrogates in each attempt. Those of names and
    addresses grow longer with every attempt.
    """
    if kind != "email" and not kind.startswith("name-"):
        return _other_number(kind, value, key + attempt.to_bytes(4, "big"))
    stream = int.from_bytes(hmac.new(key, f"{kind}\0{value}\0{attempt}".encode(), hashlib.sha512).digest(), "big")

    def draw(n: int) -> int:
        nonlocal stream
        if not stream:
            stream = int.from_bytes(hmac.new(key, f"{kind}\0{value}\0{attempt}\0more".encode(), hashlib.sha512).digest(), "big")
        stream, drawn = divmod(stream, n)
        return drawn

    if kind == "email":
        user, _, domain = value.partition("@")
        same = lambda text: "".join(str(draw(10)) if c.isdigit() else chr(97 + draw(26)) if c.isalpha() else c for c in text)
        number = draw(1000 * 10 ** attempt)
        return f"{same(user)}@{same(domain.split('.')[0])}{number}.example.com"
    _, role, script = kind.split("-")
    syllables, endings = SYLLABLES[script]
    return "".join(syllables[draw(16)] for _ in range(3 + attempt)) + endings[role]


def render(mention: str, made: str, kind: str) -> str:
    """A surrogate in the format of the mention that it replaces."""
    if kind in ("phone", "account", "social"):
        digits = iter(made)
        return "".join(next(digits) if c in "0123456789" else c for c in mention)
    if mention.isupper():
        return made.upper()
    return made.capitalize() if kind.startswith("name-") else made


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """A distinct surrogate for every distinct (kind, value).

    Surrogates that two entities share, or that equal a value in the documents, are made
    again until none is left. Where over a hundredth of a format's numbers are taken, that
    could go on for ever: such numbers keep their first surrogate, which is distinct, but may
    equal another real number. Only whether one is left reaches the driver.
    """
    @arrow_udf("string")
    def make(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        return pa.array([surrogate(k, v, a, key) for k, v, a in zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())], pa.string())

    @arrow_udf("struct<format: string, room: double>")
    def measure(kinds: pa.Array, values: pa.Array) -> pa.Array:
        rows = []
        for kind, value in zip(kinds.to_pylist(), values.to_pylist()):
            kept, base, width = ("", 1, 0) if kind == "email" or kind.startswith("name-") else number_format(kind, value)
            rows.append({"format": f"{kind} {kept} {width}", "room": float(base ** width) if width else float("inf")})
        return pa.array(rows, pa.struct([("format", pa.string()), ("room", pa.float64())]))

    distinct = stored(entities.select("kind", "value").distinct().withColumn("format", measure("kind", "value")).select("kind", "value", "format.*"), "personal-values")
    # One row for each country code and length at most.
    crowded = distinct.groupBy("format", "room").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED * F.col("room")).select("format", F.lit(True).alias("crowded"))
    table = distinct.join(F.broadcast(crowded), "format", "left").select("kind", "value", F.coalesce("crowded", F.lit(False)).alias("crowded"), F.lit(0).alias("attempt"))
    real = distinct.select(F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
    while True:
        made = stored(table.withColumn("surrogate", make("kind", "value", "attempt")), "surrogates")
        owner = made.groupBy("surrogate").agg(F.min(F.struct(~F.col("crowded"), "kind", "value")).alias("owner"), F.count("*").alias("n"))
        clashes = (made.where("NOT crowded").join(owner.join(real, "surrogate", "left").where("n > 1 OR real"), "surrogate")
                   .where(F.col("real") | (F.col("owner") != F.struct(~F.col("crowded"), "kind", "value"))).select("kind", "value", F.lit(1).alias("again")))
        if clashes.isEmpty():
            return made.select("kind", "value", "surrogate")
        table = made.join(clashes, ["kind", "value"], "left").select("kind", "value", "crowded", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))


def replace_personal(docs: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """All documents with personal data in ``text_column`` replaced, and ``n_replaced``.

    Only documents that hold personal data are stored, joined with their surrogates and
    rewritten; the others pass straight through. Null and empty texts stay as they are.
    An existing column ``n_replaced`` is replaced.
    """
    def find(data: bytes | None) -> tuple[list[dict]]:
        entities = find_personal(data.decode("utf-8", "replace")) if data else []
        return ([dict(zip(("kind", "value", "start", "stop"), e)) for e in entities],)

    item = pa.struct([("kind", pa.string()), ("value", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])
    finder = text_function(find, f"struct<found: {_FOUND}>", [pa.list_(item)], ["found"])

    @arrow_udf("string")
    def rewrite(texts: pa.Array, changes: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts, changes):
            text, at, parts = text.as_py(), 0, []
            for span in spans.as_py():
                parts += [text[at:span["start"]], render(text[span["start"]:span["stop"]], span["surrogate"], span["kind"])]
                at = span["stop"]
            out.append("".join([*parts, text[at:]]))
        return pa.array(out, pa.string())

    columns = [c for c in docs.columns if c != "n_replaced"]
    searched = docs.select(*columns, finder(text_column)["found"].alias("_found"))
    hits = stored(searched.where(F.size("_found") > 0).withColumn("_row", F.monotonically_increasing_id()), "personal-documents")
    mentions = hits.select("_row", F.explode("_found").alias("e")).select("_row", "e.*")
    made = assign_surrogates(mentions.select("kind", "value"), key)
    changes = mentions.join(made, ["kind", "value"]).groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("start", "stop", "kind", "surrogate"))).alias("_changes"))
    changed = hits.join(changes, "_row").withColumn(text_column, rewrite(text_column, "_changes")).select(*columns, F.size("_changes").alias("n_replaced"))
    return searched.where(F.size("_found") == 0).select(*columns, F.lit(0).alias("n_replaced")).unionByName(changed)
