"""Replacing personal data and secrets by keyed surrogates of the same kind and form."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starmart.llm.storage import discard, stored

TITLES = {"m": "Mr Herr Monsieur Señor Sr г-н", "f": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra г-жа"}
GENDER = {t: g for g, titles in TITLES.items() for t in titles.split()}
# Given names to replace others of the same gender and script.
GIVEN = {("m", "latin"): "Adam Boris Carl David Erik Felix Hugo Ivan Jonas Karl Leo Marco Oscar Paul Simon Victor",
         ("f", "latin"): "Alma Clara Diana Elena Flora Greta Helena Ida Julia Laura Maria Nora Olga Rosa Sofia Vera",
         ("m", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел Роман Степан Тимур Юрий",
         ("f", "cyrillic"): "Алла Вера Галина Дарья Елена Жанна Зоя Ирина Ксения Лидия Мария Нина Ольга Раиса Софья Юлия"}
# Words that follow a title without being a name.
ROLES = set("""Ambassador Chairman Chancellor Congressman Developer Director Editor Engineer Governor Judge Justice Manager
Mayor Minister President Secretary Senator Speaker Universe Vice World Word Bundeskanzler Bundeskanzlerin Bürgermeister
Kollege Präsident Präsidentin Directeur Maire Ministre Président Présidente Alcalde Ministro Presidente
Министр Президент""".split())
SYLLABLES = {"latin": "ba de fi go lu ma ne ro sa ti va zo ker lin mor son",
             "cyrillic": "ба де фи го лу ма не ро са ти ва зо кер лин мор сон"}
KINDS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])|(?<![0-9A-Za-z])[0-9a-f]{32,64}(?![0-9A-Za-z])"
              r"|(?<=password=)[^\s\"']+|(?<=token=)[^\s\"']+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "card": r"(?<![\d-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7})(?![\d-]*\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]*\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?\d{3,4}[ .-]?\d{3,4}|\d{3}[ .-]\d{3,4}[ .-]\d{4})(?![\d-]*\d)"
             r"|(?<!\w)\+\d(?:[ \u00a0\u202f.()-]{0,3}\d){7,14}(?!\d)",
    "person": rf"(?:(?<=\s)|^)(?:{'|'.join(map(re.escape, sorted(GENDER, key=len, reverse=True)))})\.? "
              r"[^\W\d_a-zа-я][^\W\d_]+(?: [^\W\d_a-zа-я][^\W\d_]+)?",
}
PATTERN = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items()))
# Every entity but a person holds one of these.
CUE = re.compile(r"[@=\d]|AKIA")


def cued(text: str) -> Iterator[tuple[int, int]]:
    """The parts of a text that can hold entities: lines with a cue, or all of it if it has a title."""
    if any(title in text for title in GENDER):
        yield 0, len(text)
        return
    end = 0
    while cue := CUE.search(text, end):
        start = text.rfind("\n", end, cue.start()) + 1 or end
        end = text.find("\n", cue.end())
        end = len(text) if end < 0 else end
        yield start, end


def entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and plain form of every entity, in order; mentions of one entity share the plain form.

    A person named in full with a title is also found where the text has the given name, the family
    name or both without one; a single word after a title is too little to follow.  The plain form of a person has a line for each name.
    """
    found, given, family = [], {}, {}
    for part in cued(text or ""):
        for m in PATTERN.finditer(text, *part):
            kind, value, start = m.lastgroup, m[0], m.start()
            if kind == "person":
                title, *names = value.split(" ")
                while names and names[0] in ROLES:
                    names.pop(0)
                if not names or names[-1] in ROLES:
                    continue
                value = " ".join(names)
                start = m.end() - len(value)
                script = "cyrillic" if re.search("[а-яА-Я]", value) else "latin"
                *first, last = value.split(" ")
                names = [f"family {script} {last.lower()}"]
                if first:
                    family |= dict.fromkeys((last, last.upper(), last.capitalize()), names[0])
                for name in first:
                    names.insert(0, f"given {GENDER[title.rstrip('.')]} {script} {name.lower()}")
                    given |= dict.fromkeys((name, name.upper(), name.capitalize()), names[0])
                plain = "\n".join(names)
            elif kind in ("phone", "card", "ssn"):
                plain = "".join(str(int(c)) for c in value if c.isdecimal())
            else:
                plain = value if kind == "secret" else value.lower()
            found.append((start, m.end(), kind, plain))
    return sorted(found + list(untitled(text, found, given, family))) if family else found


def untitled(text: str, found: list[tuple[int, int, str, str]], given: dict[str, str],
             family: dict[str, str]) -> Iterator[tuple[int, int, str, str]]:
    """Mentions of known names outside the entities ``found``."""
    either = lambda names: "|".join(map(re.escape, sorted(names))) or "(?!)"
    known = re.compile(rf"(?<!\w)(?:(?:({either(given)}) )?({either(family)})|({either(given)}))(?!\w)")
    for start, end in zip([0, *(f[1] for f in found)], [*(f[0] for f in found), len(text)]):
        for m in known.finditer(text, start, end):
            names = given.get(m[1] or m[3]), family.get(m[2])
            yield m.start(), m.end(), "person", "\n".join(filter(None, names))


def keyed(kind: str, plain: str) -> list[tuple[str, str]]:
    """Kind and plain form of the values that get surrogates of their own: each name of a person, or the entity."""
    return [tuple(name.split(" ", 1)) for name in plain.split("\n")] if kind == "person" else [(kind, plain)]


def surrogate(kind: str, plain: str, key: str, attempt: int = 0) -> str:
    """The plain form of the replacement: other characters of the same classes, in the same places.

    Later attempts add characters, so that there is always a value that no other entity has.
    """
    extra = max(0, attempt - 3)
    stream = int.from_bytes(b"".join(blake2b(f"{kind}\0{plain}\0{attempt}\0{i}".encode(), key=key.encode()[:64]).digest()
                                     for i in range(1 + len(plain) // 48)), "big")

    def draw(n: int) -> int:
        nonlocal stream
        stream, got = divmod(stream, n)
        return got

    if kind in ("given", "family"):
        *gender, script, _ = plain.split(" ")
        parts = SYLLABLES[script].split()
        syllables = lambda n: "".join(parts[draw(len(parts))] for _ in range(n))
        if kind == "family":
            return syllables(4 + extra).capitalize()
        names = GIVEN[gender[0], script].split()
        return names[draw(len(names))] + syllables(attempt and attempt + 1)
    if kind == "ip":
        return ".".join(str(1 + draw(254)) for _ in range(4 + extra))
    hexadecimal = kind == "secret" and re.fullmatch("[0-9a-f]+", plain)
    head = 4 if plain.startswith("AKIA") else 1 if kind in ("phone", "card") else 0
    body, tail = plain[head:], ""
    if kind == "email":
        body, tail = plain.rpartition(".")[0], "." + plain.rpartition(".")[2]
    if not any(c.isalpha() or c.isdigit() for c in body):
        # Nothing to exchange: new letters stand for a secret of signs, or before those of an address.
        extra, body = extra + 8, "" if kind == "secret" else body
    body = ("0" if kind in ("phone", "card", "ssn") else "x") * extra + body
    other = plain[:head] + "".join("0123456789abcdef"[draw(16)] if hexadecimal else _other(c, draw) for c in body) + tail
    return other[:-1] + _check_digit(other[:-1]) if kind == "card" and plain[-1] == _check_digit(plain[:-1]) else other


def _other(c: str, draw) -> str:
    if c.isdigit():
        return str(draw(10))
    if not c.isalpha():
        return c
    letter = chr((0x430 if "Ѐ" <= c <= "ӿ" else 97) + draw(26))
    return letter.upper() if c.isupper() else letter


def _check_digit(digits: str) -> str:
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def written(value: str, kind: str, other: str) -> str:
    """``other`` in the form of ``value``: the same separators and capitals."""
    more = len(other) - len(value)
    if kind in ("phone", "card", "ssn"):
        digits = iter(other)
        return "".join([next(digits) if c.isdigit() else c for c in value] + list(digits))
    if kind == "email":
        return other[:more] + "".join(o.upper() if v.isupper() else o for v, o in zip(value, other[more:]))
    return other.upper() if kind == "person" and value.isupper() else other


def retries(texts: DataFrame, key: str) -> DataFrame:
    """``text_id`` and the ``attempts`` (kind, plain form, number) of entities that need a further surrogate.

    All distinct entities get a surrogate; where two share one, or it is itself an
    entity of the corpus, all but the first draw again until none collide.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, k, p) for i, t in zip(batch.column("text_id").to_pylist(), batch.column("text"))
                     for k, p in {n for _, _, *e in entities(t.as_py()) for n in keyed(*e)}]
            yield pa.RecordBatch.from_pylist([dict(zip(("text_id", "kind", "plain"), f)) for f in found],
                                             pa.schema([("text_id", pa.int64()), ("kind", pa.string()), ("plain", pa.string())]))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, plain, attempt = (batch.column(c).to_pylist() for c in ("kind", "plain", "attempt"))
            other = [surrogate(k, p, key, a) for k, p, a in zip(kind, plain, attempt)]
            yield batch.append_column("other", pa.array(other, pa.string()))

    mentions = stored(texts.mapInArrow(find, "text_id long, kind string, plain string"), "mentions")
    known = mentions.select("kind", "plain").distinct()
    drawn = stored(known.withColumn("attempt", F.lit(0))
                   .mapInArrow(draw, "kind string, plain string, attempt int, other string"), "surrogates")
    first = F.row_number().over(Window.partitionBy("kind", "other").orderBy("attempt", "plain")) == 1
    taken = known.select("kind", F.col("plain").alias("other"), F.lit(True).alias("taken")).distinct()
    while True:
        judged = drawn.withColumn("first", first).join(taken, ["kind", "other"], "left")
        free = F.col("first") & F.col("taken").isNull()
        again = judged.select("kind", "plain", F.when(free, F.col("attempt")).otherwise(F.col("attempt") + 1).alias("attempt"),
                              free.alias("free"))
        again = stored(again, "attempts")
        if again.where("not free").isEmpty():
            break
        step = stored(again.drop("free").mapInArrow(draw, "kind string, plain string, attempt int, other string"), "surrogates")
        discard(drawn)
        drawn = step
    return (mentions.join(drawn.where("attempt > 0").drop("other"), ["kind", "plain"])
            .groupBy("text_id").agg(F.collect_set(F.struct("kind", "plain", "attempt")).alias("attempts")))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and ``n_entities`` added in a struct beside the row.

    Returns ``doc`` (the row, columns unchanged) and ``n_entities``.  An entity gets the
    same surrogate wherever and however it is written, and no two get the same one.
    Texts without entities, null ones included, stay as they are.
    """
    text_id = F.xxhash64("text")
    texts = docs.select(text_id.alias("text_id"), "text")
    extra = retries(texts, key)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, out, counts = batch.column("doc"), [], []
            for text, attempts in zip(doc.field("text"), batch.column("attempts").to_pylist()):
                text, at, parts = text.as_py(), 0, []
                tries = {(a["kind"], a["plain"]): a["attempt"] for a in attempts or ()}
                count = 0
                for start, end, kind, plain in entities(text):
                    other = " ".join(surrogate(*name, key, tries.get(name, 0)) for name in keyed(kind, plain))
                    parts += [text[at:start], written(text[start:end], kind, other)]
                    at, count = end, count + 1
                out.append("".join([*parts, text[at:]]) if count else text)
                counts.append(count)
            fields = [pa.array(out, f.type) if f.name == "text" else doc.field(f.name) for f in doc.type]
            yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(fields, fields=list(doc.type)),
                                              pa.array(counts, pa.int32())], ["doc", "n_entities"])

    rows = (docs.select(text_id.alias("text_id"), F.struct("*").alias("doc"))
            .join(extra, "text_id", "left").select("doc", "attempts"))
    return rows.mapInArrow(replace, StructType([rows.schema["doc"], StructField("n_entities", IntegerType())]))
