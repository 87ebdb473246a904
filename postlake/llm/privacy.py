"""Personal data in text: exact patterns, and a classifier that needs no labels.

Emails, IP addresses, payment cards and international phone numbers follow
fixed rules. Other identifiers (account numbers, keys, numbers written in a
local style, names after a title, postal addresses) have none, so several weak
labelers vote on every candidate. Expectation-maximisation estimates how far
each labeler can be trusted, and a classifier trained on the votes' combined
odds decides from a candidate's shape and context.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.common import documents, map_rows
from postlake.runtime import materialize

KINDS = ("email", "ip", "card", "phone")
OTHER = "identifier"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Emails, IP addresses, cards and phones as ``kind, start, end``, in order
    of kind and place. Matches of one kind never overlap; a match that fails
    its check is dropped and not tried again in another form."""
    found, past = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > past and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append(("email", start, m.end()))
                past = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


_CUE = (r"\b(?:phone|tel|call|fax|mobile|account|iban|card|passport|ssn|id|user|login|mail|contact|"
        r"token|key|password|secret|konto|cuenta|compte|tarjeta|carte|karte|telefon|tel[eé]fono)")
_CUES = re.compile(rf"(?i){_CUE}\W{{0,4}}$")
# Words that stand before a person's name, in English, German, French and Spanish.
_TITLE = r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Herrn|Frau|Monsieur|Madame|Mademoiselle|Mme|Señor|Señora|Señorita|Sra)\.? "
_TITLES = re.compile(rf"{_TITLE}$")
# Postal addresses, by the words for streets in these languages: 12 Park Road, 5 rue Haute, Parkstraße 12, calle Mayor 5.
_STREET = (r"(?<!\w)[0-9]{1,4}[a-z]?,? (?:(?:[A-Z]\w++ ){1,3}(?:Street|Road|Avenue|Lane|Drive|Boulevard|Square|Court)\b"
           r"|(?:rue|avenue|boulevard|place|quai|chemin|impasse) (?:d[eu]s? |la |l')*+[A-Z]\w++)"
           r"|\b[A-Z]\w++(?= [0-9])(?:(?<=straße)|(?<=strasse)|(?<=weg)|(?<=platz)|(?<=gasse)|(?<=allee)) [0-9]{1,4}\b"
           r"|\b(?:[Cc]alle|[Aa]venida|[Pp]laza|[Pp]aseo) (?:del? |las? |los )*+[A-Z]\w++,? [0-9]{1,4}\b")
_IBAN = r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
# Where a candidate starts, one line for each kind of word that a labeler can take for personal: bank accounts and
# postal addresses, numbers written in groups, what follows a cue or a title, a longer number or the sign of an
# address, long hex or mixed-case words.
_SEED = re.compile(
    rf"\b(?:{_IBAN}|{_STREET}"
    r"|[0-9]{2,4}(?:[-.)( ]++[0-9]{2,4}){2,}+(?!\w)"
    rf"|(?:(?i:{_CUE})\W{{1,4}}|{_TITLE}(?=[A-Z]))(?P<named>\w))"
    r"|[0-9]{4}|@"
    r"|(?<![A-Za-z0-9+/_-])(?:[0-9a-f]{24}|(?=[A-Za-z0-9+/_-]{20})(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z+/_-]*[0-9])")
_CANDIDATE = re.compile(r"[\w@.+():/-]*+")
_TRIM = ".,:;()/- "
_GIVEN = re.compile(r"[:=]\W{0,3}$")
_PUBLIC = re.compile(r"(?i)\b(?:isbn|version|page|chapter|year|since|no|fig|table|section|vol|http|https|www)\W{0,4}$")
# Domains reserved for examples and tests: nobody has an address there.
_RESERVED = re.compile(r"(?:.*\.)?(?:example(?:\.(?:com|net|org))?|test|invalid|localhost)")

# What a word can look like, first match first.
_FORMS = [(name, re.compile(pattern)) for name, pattern in (
    ("date", r"(?:1[5-9]|20)[0-9]{2}(?:[-/.][0-9]{1,2}){0,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\1(?:1[5-9]|20)[0-9]{2}"),
    ("account", _IBAN),
    ("street", _STREET),
    ("key", r"[0-9a-f]{24,}|[0-9A-F]{24,}|(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])[A-Za-z0-9+/_-]{20,}"),
    ("address", r"[^@]+@[^@].*"),
    ("handle", r"@.*"),
    ("card", r"[0-9](?:[ -]?[0-9]){12,18}"),
    ("groups", r"[0-9]{2,4}(?:[-.)( ]+[0-9]{2,4}){2,}"),
    ("number", r"[0-9]{9,}"),
    ("short", r"[0-9]{1,6}"))]


def _account_checks(word: str) -> bool:
    """Whether an international bank account number has its right check digits."""
    plain = word.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def form(word: str) -> str:
    """What a word looks like. Numbers with check digits that do not fit are
    ``failed``: whatever they count, they belong to no card or account."""
    found = next((name for name, pattern in _FORMS if pattern.fullmatch(word)), "")
    if found == "card" and not luhn(_digits(word)) or found == "account" and not _account_checks(word):
        return "failed"
    if found == "address" and _RESERVED.fullmatch(word.rpartition("@")[2].lower()):
        return "reserved"
    return found


# Share of right votes that each labeler is given at first, in the order of the votes: what stands nearby says less
# than the word itself. And the share of candidates that are personal where nobody has an opinion.
TRUST = np.array([0.9, 0.9, 0.9, 0.9, 0.9, 0.9, 0.9, 0.6, 0.9])
PERSONAL = 0.25


def _votes(word: str, before: str, near: bool) -> str:
    """One character a labeler: + personal, - not personal, 0 no opinion."""
    looks = form(word)
    titled = _TITLES.search(before) and word[0].isupper()
    prose = word.isalpha() and not titled and not _GIVEN.search(before)
    return "".join((
        "+" if looks in ("number", "groups") else "-" if looks == "short" else "0",
        "+" if looks == "key" else "0",
        "+" if looks in ("card", "account") else "-" if looks == "failed" else "0",
        "-" if looks == "date" else "0",
        "+" if looks == "address" else "-" if looks in ("handle", "reserved") else "0",
        "+" if looks == "street" or titled else "0",
        "+" if _CUES.search(before) and not prose else "-" if _PUBLIC.search(before) else "0",
        "+" if near else "0",
        "-" if prose else "0"))


def _shape(word: str, before: str) -> str:
    """What the classifier sees: a few coarse features, so that their
    combinations stay few however large the corpus is."""
    digits = len(_digits(word))
    return "|".join((f"len{min(6, len(word) // 6)}", f"digits{min(6, digits // 3)}", f"share{4 * digits // len(word)}",
                     form(word), "mixed" if re.search("[A-Za-z]", word) else "",
                     ("given" if _GIVEN.search(before) else "prose") if word.isalpha() else "",
                     "title" if _TITLES.search(before) else "",
                     "cue" if _CUES.search(before) else "public" if _PUBLIC.search(before) else ""))


def candidates(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int, str, str, bool]]:
    """``start, end, votes, shape, exact`` of the ``known`` spans (exact), and of
    other words that may identify somebody and do not overlap them."""
    taken = sorted((a, b) for _, a, b in known)
    found, past, k = [], 0, 0
    for i, (start, end) in enumerate(taken):
        near = any(abs(a - start) < 80 for a, _ in taken[max(0, i - 1):i] + taken[i + 1:i + 2])
        word, before = text[start:end], text[max(0, start - 24):start]
        found.append((start, end, _votes(word, before, near), _shape(word, before), True))
    while seed := _SEED.search(text, past):
        start = seed.start("named") if seed["named"] else seed.start()
        while start > past and not text[start - 1].isspace() and text[start - 1] not in "\"'<>|,;=":
            start -= 1
        end = _CANDIDATE.match(text, seed.end()).end()
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k < len(taken) and taken[k][0] < end:
            if start >= taken[k][0] or not text[taken[k][0] - 1].isspace():
                past = _CANDIDATE.match(text, min(end, taken[k][1])).end()
                continue
            end = taken[k][0]  # groups of digits that run into a known span
        past = end
        while end > start and text[end - 1] in _TRIM:
            end -= 1
        while start < end and text[start] in _TRIM:
            start += 1
        if end - start < 4:
            continue
        near = any(abs(a - start) < 80 for a, _ in taken[max(0, k - 1):k + 1])
        before = text[max(0, start - 24):start]
        word = text[start:end]
        found.append((start, end, _votes(word, before, near), _shape(word, before), False))
    return found


def reliabilities(patterns: list[str], counts: np.ndarray, certain: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that a candidate with each vote pattern is personal, from
    expectation-maximisation over how often the patterns occur. Each labeler has
    its own share of right votes, never taken to be worse than guessing; no
    opinion says nothing. ``certain`` counts the patterns of exact spans, which
    are personal."""
    votes = np.array([["-0+".index(c) - 1 for c in p] for p in patterns])
    cast = ((votes != 0) * (counts + certain)[:, None]).sum(0)
    right = TRUST
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-votes @ np.log(right / (1 - right))))
        agreed = (votes > 0) * (chance * counts + certain)[:, None] + (votes < 0) * ((1 - chance) * counts)[:, None]
        right = np.clip((agreed.sum(0) + 10 * TRUST) / (cast + 10), 0.5, 0.99)
    # The base rate counts only now: before, it would wear down labelers that vote alone.
    return 1 / (1 + np.exp(-votes @ np.log(right / (1 - right))) * (1 - PERSONAL) / PERSONAL)


def train(patterns: list[tuple[str, str, bool, int]]) -> dict[str, float]:
    """Logistic classifier over shapes, fitted to the labelers' combined odds.
    ``patterns`` counts, over all documents, each pair of votes and shape, of
    exact spans (true) and of mere candidates."""
    if not patterns:
        return {}
    votes = sorted({p[0] for p in patterns})
    shapes = sorted({p[1] for p in patterns})
    counts = np.zeros((2, len(votes), len(shapes)))
    for v, s, exact, n in patterns:
        counts[int(exact), votes.index(v), shapes.index(s)] += n
    target = reliabilities(votes, counts[0].sum(1), counts[1].sum(1)) @ counts[0] + counts[1].sum(0)
    total = counts.sum((0, 1))
    names = sorted({f for s in shapes for f in s.split("|") if f})
    x = np.array([[1.0, *(f in s.split("|") for f in names)] for s in shapes])
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's steps
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (target - total * p) - 0.1 * weights
        curve = (x * (total * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return dict(zip(shapes, (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))).tolist(), strict=True))


def _personal(seen: DataFrame, least: float) -> list[str]:
    """Shapes that the classifier takes for personal data, from the ``votes,
    shape, exact`` of all candidates. Shapes are few, whatever the corpus."""
    counts = seen.groupBy("votes", "shape", "exact").count().collect()
    return [shape for shape, chance in train([tuple(r) for r in counts]).items() if chance >= least]


def find(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id, exact, added`` of every document (null text: empty), both
    arrays of ``kind, start, end`` in code points, ends exclusive. Exact spans
    always stay; added ones never overlap them. Repeated rows each give their
    own row, and an empty table gives none."""
    def rows(batches: Iterator[dict]):
        for b in batches:
            exact = [exact_spans(t) for t in b["text"]]
            more = [candidates(t, e) for t, e in zip(b["text"], exact, strict=True)]
            yield (b["doc_id"], [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in e] for e in exact],
                   [[dict(zip(("start", "end", "votes", "shape", "exact"), s, strict=True)) for s in m] for m in more])

    scanned = materialize(map_rows(
        documents(docs), "doc_id long, exact array<struct<kind:string,start:int,end:int>>, "
                         "more array<struct<start:int,end:int,votes:string,shape:string,exact:boolean>>", rows))
    chosen = _personal(scanned.select(F.explode("more").alias("c")).select("c.*"), least)
    personal = F.filter("more", lambda c: ~c["exact"] & c["shape"].isin(chosen))
    return scanned.select("doc_id", "exact", F.transform(personal, lambda c: F.struct(
        F.lit(OTHER).alias("kind"), c["start"].alias("start"), c["end"].alias("end"))).alias("added"))


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def summarize(found: DataFrame) -> DataFrame:
    """Counts of spans by kind, a digest of the exact ones, and all spans as text
    (``kind:start:end``, comma-joined, kinds in their fixed order)."""
    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(F.size(F.filter("exact", _of_kind(k))).cast("long").alias(f"n_{k}") for k in KINDS),
        F.size("added").cast("long").alias(f"n_{OTHER}"),
        F.sha2(written(F.col("exact")), 256).alias("base_sha256"),
        written(F.concat("exact", "added")).alias("spans"))


def masked(text: str, shapes: frozenset[str]) -> str:
    """The text with each span of personal data replaced by its kind in
    brackets; spans that overlap get the first one's."""
    known = exact_spans(text)
    spans = [(a, b, kind) for kind, a, b in known]
    spans += [(a, b, OTHER) for a, b, _, shape, exact in candidates(text, known) if not exact and shape in shapes]
    out, past = [], 0
    for a, b, kind in sorted(spans):
        if a >= past:
            out += [text[past:a], f"[{kind}]"]
        past = max(past, b)
    return "".join([*out, text[past:]])


def mask(docs: DataFrame, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text_col`` masked. Rows, their order
    and other columns stay as they are, and a null text stays null."""
    def vote(batches: Iterator[dict]):
        for b in batches:
            found = [c[2:] for t in b["text"] for c in candidates(t, exact_spans(t))]
            if found:
                yield tuple(zip(*found, strict=True))

    shapes = frozenset(_personal(map_rows(docs.select(F.coalesce(text_col, F.lit("")).alias("text")),
                                          "votes string, shape string, exact boolean", vote), least))

    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: masked(t, shapes), na_action="ignore")

    return docs.withColumn(text_col, hide(text_col))
