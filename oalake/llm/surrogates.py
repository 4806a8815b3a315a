"""Keyed replacement of personal data by values of the same kind, format, script and gender."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from unicodedata import category

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oalake.llm.tables import stored

# Titles that announce a name.  They stay in the text, so a name's gender stays clear.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Don Doña Господин Госпожа".split()
# Words after which people give their own name.
CUES = "name is|heiße|m'appelle|m’appelle|me llamo|Me llamo|mi chiamo|Mi chiamo|меня зовут|Меня зовут".split("|")
# Given names that announce a surname.  Names that are also common words or places are left out.
GIVEN = frozenset("""
Aaron Abdul Adam Adrian Agnes Ahmed Aisha Alan Albert Alejandro Alex Alexander Alexandra Alexei Ali Alice Alina Amanda Amelia Amina Amy Ana Anastasia
Andrea Andreas Andrei Andrew Andrzej Angela Anita Anja Anna Anne Annie Antoine Anton Antonio Arthur Astrid Ayşe Barbara Beatrice Benjamin Bernard Bernd
Birgit Boris Brian Brigitte Bruno Camille Carl Carla Carlos Carmen Carol Caroline Catherine Cécile Charles Charlotte Chloe Christina Christine Christoph
Christopher Claire Claudia Claus Cynthia Daniel Daniela David Deborah Denis Dennis Diana Diego Dieter Dmitri Dmitry Dominik Donald Dorothy Edward Ekaterina
Elena Elisabeth Elizabeth Ella Emily Emma Eric Erik Eva Fatima Felix Fernando Florian Francesca Francesco Francisco François Françoise Frank Franz Friedrich
Gabriel Gabriele Gary George Gerhard Giovanni Giulia Giuseppe Greta Guillaume Günter Gustav Hannah Hans Hassan Heather Heinrich Heinz Helen Helena Helga
Helmut Henri Henry Hélène Hiroshi Hugo Ibrahim Igor Ines Ingrid Irina Isabel Isabelle Ivan Jack Jacob Jacques James Jan Jane Janet Jason Javier Jean Jennifer
Jeremy Jessica Joan Johann Johannes John Jonas Jonathan José Joseph Joshua Juan Julia Julian Julie Jürgen Karen Karin Karl Katarzyna Katherine Kathleen Kenji
Kenneth Kevin Klaus Krzysztof Larry Lars Laura Lauren Léa Leon Linda Lisa Louis Louise Luca Lucas Lucia Luis Lukas Manuel Marc Marco Margaret Maria Marie
Marina Mario Marta Martin Mary Mateo Matthew Matthias Max Megan Mehmet Michael Michel Michelle Miguel Mikhail Mohamed Mohammed Monika Monique Nancy Natalia
Natalie Nathan Nicholas Nicolas Nicole Nikolai Nina Oleg Olga Oliver Olivia Omar Oscar Otto Pablo Pamela Patricia Patrick Paul Paula Pavel Pedro Peter Petra
Philip Philippe Pierre Piotr Rachel Rafael Raj Ralph Raymond Rebecca René Richard Robert Roberto Roger Ronald Ruth Ryan Samuel Sandra Sara Sarah Scott Sebastian
Sergei Sergey Sergio Sharon Sofía Sophie Stefan Stephanie Stephen Steven Susan Susanne Svetlana Sven Sylvie Tatiana Theresa Thomas Thierry Timothy Tobias Tom
Ulrich Ursula Uwe Valentina Vera Viktor Vincent Vladimir Walter Werner William Wolfgang Yuki Yusuf Yves Zoe
Александр Алексей Анастасия Андрей Анна Антон Борис Валентина Василий Виктор Владимир Галина Дмитрий Евгений Екатерина Елена Иван Игорь Ирина Ксения Мария
Марина Михаил Наталья Николай Оксана Олег Ольга Павел Пётр Светлана Сергей Татьяна Юлия Юрий
Αλέξανδρος Άννα Γιάννης Γιώργος Δημήτρης Ελένη Κατερίνα Κώστας Μαρία Νίκος Σοφία""".split())
CAPITAL = r"(?=[^\W\d_a-zß-ÿα-ωа-я])"
# A possessive ending is no part of a name, an address after it none at all.
NAME = r"[^\W\d_]+(?:[-'’](?!s\b)[^\W\d_]+)*(?![\w@])"
UPPER = "A-ZÀ-ÖØ-ÞĀĂĄĆČĎĐĘĚĞİŁŃŇŐŘŚŞŠŤŮŰŹŻŽΆΈ-ΫЀ-Я"
# Particles and initials stay, the rest of a name is replaced.
PARTICLE = r"(?:(?:van|von|der|den|de|du|del|della|di|da|dos|la|le|bin|ibn|al|el|y) |[%s]\. )" % UPPER
FULL_NAME = rf"(?:{PARTICLE}){{0,3}}{CAPITAL}{NAME}(?: (?:{PARTICLE}){{0,3}}{CAPITAL}{NAME}){{0,2}}"
# Things called after a person keep their name.
PLACE = re.compile(r" (?:river|lake|mountains?|valley|island|glacier|street|bridge|dam|crater)\b")

PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}",
    "secret": r"(?<!\w)(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{32,}(?!\w)",
    "token": r"(?<!\w)A(?:KIA|SIA)[0-9A-Z]{16}(?!\w)",
    "account": r"(?<![\w.])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "address": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "address6": r"(?<![\w:.])(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}(?![\w:])|(?<![\w:.])(?:[0-9a-fA-F]{1,4}:){2,6}(?::[0-9a-fA-F]{1,4}){1,5}(?![\w:])",
    "card": r"(?<![\w.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
    "phone": r"(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\w)"
             r"|(?<![\w.-])[2-9]\d{2}-[2-9]\d{2}-\d{4}(?![\w-])|(?<![\w.-])[2-9]\d{2}\.[2-9]\d{2}\.\d{4}(?![\w-])|(?<![\w.-])0\d{2,4} \d{3,4} \d{4}(?![\w-])",
    "number": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
}

# Letters change places within their line, so vowels stay vowels and a script stays itself.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäãåèéêëìíîïòóôöõùúûü", "αεηιουω", "βγδζθκλμνξπρστφχψ",
             "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ")
LETTERS = {letter: (alphabet, i) for alphabet in ALPHABETS for i, letter in enumerate(alphabet)}

# After this many attempts, surrogates grow, so that there are always enough.
SAME_LENGTH_ATTEMPTS = 3

# The end of a name tells its gender in many languages and stays.
NAME_ENDS = ("ova", "eva", "ina", "ова", "ева", "ина")


NUMBERED = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
SPACE = "[ \u00a0\u202f]"
NAMED = re.compile(rf"\b(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(CUES)}){SPACE}({FULL_NAME})")
ANNOUNCED = [f"{title}{end}{space}" for title in TITLES for end in ("", ".") for space in " \u00a0\u202f"] + CUES
# A capitalised word and, ahead of it, the rest of a name.  It starts with a plain set of letters, which is quick to search for.
CAPITALISED = re.compile(rf"[{UPPER}](?<!\w.)[^\W\d_]+(?:-[^\W\d_]+)*(?= [{UPPER}a-z])")
REST = re.compile(rf" {FULL_NAME}")
PART = re.compile(rf"(?<!\w){CAPITAL}(?![{UPPER}](?!\w)){NAME}")
WORD = re.compile(r"[^\W\d_]+")
# Scripts without spaces between words.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")

# All kinds but names start in a word with a digit or an @ and go on in such words or, for accounts, in capitals.
# So only such runs of words are searched.
SIGN = re.compile(r"[@\d]")
RUN = re.compile(r"\S*(?:\s(?:[A-Z]+(?![^\W_])\S*|\S*?[@\d]\S*))*")


def mentions(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every entity in ``text``, in order."""
    found, at = [], 0
    while sign := SIGN.search(text, at):
        start = sign.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        at = RUN.match(text, start).end()
        found += [(*m.span(), m.lastgroup) for m in NUMBERED.finditer(text, start, at)]
    return sorted(found + names(text, found))


def names(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Names of people outside the ``taken`` spans.

    A name is first found after a title, after words like "my name is", or by its given name.
    Each of its parts is then found wherever the text has it.
    """
    spans = [m.span(1) for m in NAMED.finditer(text)] if any(words in text for words in ANNOUNCED) else []
    for first in CAPITALISED.finditer(text):
        if first[0].partition("-")[0] in GIVEN and (rest := REST.match(text, first.end())):
            spans.append((first.start(), rest.end()))
    if not spans:
        return []
    spans += further_mentions(text, {part for start, end in spans for part in PART.findall(text[start:end])})
    found, last, ends = [], 0, [end for _, end, _ in taken]
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        near = bisect_right(ends, start)
        if start >= last and (near == len(taken) or end <= taken[near][0]):
            found.append((start, end, "name"))
            last = end
    return found


def further_mentions(text: str, parts: set[str]) -> Iterator[tuple[int, int]]:
    """Where ``text`` has a part of a name as a word, also in capitals.

    If the text also has it as a common word ("Will", "will"), its capital tells a name only within a sentence.
    """
    forms = parts | {part.upper() for part in parts}
    places = [m.span() for m in WORD.finditer(text)]
    common = {text[start:end] for start, end in places}
    for form in forms:
        # Compound names, and names in scripts without spaces, are not whole words of the text.
        if UNSPACED.match(form) or not WORD.fullmatch(form):
            places += [m.span() for m in re.finditer(re.escape(form), text)]
    for start, end in places:
        word = text[start:end]
        if word not in forms:
            continue
        if word.lower() != word and word.lower() in common and not re.match(r"[\w,;] ", text[max(0, start - 2):start]):
            continue
        if text[max(0, start - 4):start].lower() == "the " and PLACE.match(text, end):
            continue
        yield start, end


@lru_cache(1 << 14)
def line_of(letter: str) -> tuple[str, int] | None:
    """The letters that may take the place of a lower-case ``letter`` or digit, and its own place among them.

    Letters outside ``ALPHABETS`` change with their neighbours in Unicode, which are of the same script.
    """
    if letter in LETTERS or len(letter) != 1 or not letter.isalpha() and not letter.isdecimal():
        return LETTERS.get(letter)
    first, size = (ord(letter) - int(letter), 10) if letter.isdecimal() else (ord(letter) & ~63, 64)
    line = "".join(c for c in map(chr, range(first, first + size))
                   if category(c) == category(letter) and c not in LETTERS and c.upper().lower() == c and len(c.upper()) == 1)
    return (line, line.index(letter)) if letter in line else None


def permuted(number: int, size: int, key: bytes) -> int:
    """A keyed permutation of 0..size-1: a Feistel network, repeated until the result is in range."""
    half = max(1, (max(2, size) - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    while True:
        left, right = number >> half, number & mask
        for turn in range(6):
            block = blake2b(b"%d %x" % (turn, right), key=key, digest_size=32 if half <= 256 else 64).digest()
            while len(block) * 8 < half:
                block += blake2b(block, key=key).digest()
            left, right = right, left ^ int.from_bytes(block, "big") & mask
        number = left << half | right
        if number < size:
            return number


def reworded(value: str, key: bytes, keep: Callable[[int], bool] = lambda at: False) -> str:
    """Permute the letters and digits of ``value`` within their alphabets; case and other characters stay.

    Values of one format go to different values of that format.
    """
    number, size, places = 0, 1, []
    for at, letter in enumerate(value):
        if (line := line_of(letter.lower())) and not keep(at):
            alphabet, i = line
            number, size = number * len(alphabet) + i, size * len(alphabet)
            places.append((at, alphabet))
    if size == 1:
        return value
    # The format is part of the key, so equal numbers of different formats part.
    number = permuted(number, size, blake2b("".join(a[0] for _, a in places).encode(), key=key, digest_size=32).digest())
    out = list(value)
    for at, alphabet in reversed(places):
        number, i = divmod(number, len(alphabet))
        out[at] = alphabet[i].upper() if value[at].isupper() else alphabet[i]
    return "".join(out)


def checks(digits: str) -> bool:
    """Whether a card number's last digit fits the others."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


@lru_cache(1 << 16)
def surrogate(kind: str, value: str, attempt: int, key: bytes) -> str:
    """The replacement of ``value``; another ``attempt`` gives another one, in the end a longer one."""
    growth = max(0, attempt + 1 - SAME_LENGTH_ATTEMPTS)
    key = blake2b(f"{kind} {attempt}".encode(), key=key, digest_size=32).digest()
    if kind == "secret":
        return f"{permuted(int(value, 16), 16 ** len(value), key):0{len(value)}x}"
    if kind == "address":
        number = permuted(int.from_bytes(bytes(map(int, value.split("."))), "big"), 1 << 32, key)
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "address6":
        digits = re.sub("[^0-9a-fA-F]", "", value)
        new = iter(f"{permuted(int(digits, 16), 16 ** len(digits), key):0{len(digits)}x}")
        return re.sub("[0-9a-fA-F]", lambda m: next(new), value)
    if kind == "token":
        return reworded(value, key, lambda at: at < 4)
    if kind == "card":
        valid, found = checks(re.sub(r"\D", "", value)), reworded(value, key)
        while checks(re.sub(r"\D", "", found)) != valid:
            found = reworded(found, key)
        return found
    if kind == "email":
        value = "n" * growth + value.lower()
        end = value.rindex(".")
        return reworded(value, key, lambda at: at > end)
    if kind == "phone":
        value += "0" * growth
        code = re.match(r"\+\d+", value)
        return reworded(value, key, lambda at: code is not None and at < min(code.end(), 4))
    if kind == "name":
        tail = 3 if value.lower().endswith(NAME_ENDS) else 1 if value[-1] < "\u0530" else 0
        end = len(value) - tail
        # Its own letters, once more for each further attempt, keep a longer name in its script.
        more = (value if value.isupper() else value.lower()) * growth
        if end == 0:
            value, end = value + more, len(more) + 1
        else:
            value, end = value[:end] + more + value[end:], end + len(more)
        return reworded(value, key, lambda at: at >= end)
    return reworded(value, key)


def parts(kind: str, value: str) -> list[str]:
    """What is replaced as one: each part of a name by itself, so that a surname alone still fits the full name."""
    return PART.findall(value) if kind == "name" else [value.lower() if kind == "email" else value]


def entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text hash, text) rows to one row per distinct entity of a text."""
    for batch in batches:
        found = [(key, *entity) for key, text in zip(*(c.to_pylist() for c in batch.columns))
                 for entity in {(kind, part) for a, b, kind in mentions(text) for part in parts(kind, text[a:b])}]
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))],
                                         ["text_hash", "kind", "value"])


def with_surrogates(table: DataFrame, key: bytes) -> DataFrame:
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [surrogate(*row, key) for row in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new, pa.string())], ["kind", "value", "attempt", "surrogate"])
    return table.select("kind", "value", "attempt").mapInArrow(named, "kind string, value string, attempt int, surrogate string")


def further_attempts(known: DataFrame, key: bytes) -> DataFrame:
    """The entities whose first surrogate is taken: by another entity's surrogate or by a real value of the corpus.

    They try again until all surrogates differ from each other and from what they hide.
    Short names can be too few for that, so later attempts give longer ones.
    """
    assigned = stored(with_surrogates(known.withColumn("attempt", F.lit(0)), key), "surrogates")
    while True:
        first = assigned.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("first"), F.count("*").alias("n")).where("n > 1")
        twice = (assigned.join(first, ["kind", "surrogate"]).where("value <> first.value").select("kind", "value"))
        real = assigned.join(known.select("kind", F.col("value").alias("surrogate")), ["kind", "surrogate"]).select("kind", "value")
        clash = stored(twice.union(real).distinct().withColumn("clash", F.lit(1)), "surrogate-clashes")
        if clash.isEmpty():
            return assigned.where("attempt > 0").select("kind", "value", "attempt")
        again = assigned.join(clash, ["kind", "value"]).withColumn("attempt", F.col("attempt") + 1)
        assigned = stored(assigned.join(clash, ["kind", "value"], "left_anti").select("kind", "value", "attempt", "surrogate")
                          .union(with_surrogates(again, key)), "surrogates")


def pseudonymised(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data and secrets in all texts by keyed surrogates.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``text`` with the replacements, and ``n_replaced``.

    The same value gets the same surrogate everywhere, different values get different
    ones.  Most follow from the key alone; only entities whose surrogate was taken are
    looked up, by a join with the texts that have them.

    A NULL text stays NULL.  Ids play no part, so they may repeat or be NULL.  An
    empty table gives an empty result.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = stored(keyed.where("text IS NOT NULL").select("text_hash", "text").mapInArrow(entities, "text_hash long, kind string, value string"), "entities")
    further = further_attempts(stored(found.select("kind", "value").distinct(), "distinct-entities"), key)
    by_text = stored(found.join(further, ["kind", "value"]).groupBy("text_hash")
                     .agg(F.collect_set(F.struct("kind", "value", "attempt")).alias("attempts")), "further-attempts")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, attempts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                tries = {(a["kind"], a["value"]): a["attempt"] for a in attempts or []}
                found, out, at = mentions(text or ""), [], 0
                for start, end, kind in found:
                    def one(value: str) -> str:
                        return surrogate(kind, value, tries.get((kind, value), 0), key)
                    value = text[start:end]
                    new = PART.sub(lambda m: one(m[0]), value) if kind == "name" else one(parts(kind, value)[0])
                    out += [text[at:start], new]
                    at = end
                texts.append("".join([*out, text[at:]]) if found else text)
                counts.append(len(found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int32())], ["doc_id", "text", "n_replaced"])

    return (keyed.join(by_text, "text_hash", "left").select("doc_id", "text", "attempts")
            .mapInArrow(replace, "doc_id long, text string, n_replaced int"))
