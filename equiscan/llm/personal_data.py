"""Finds personal data in texts by exact patterns and by weak supervision.

Four patterns find what has a fixed form: e-mail addresses, IP addresses, payment cards and
international phone numbers. Looser candidates (other long numbers, masked addresses, titled names)
are judged by labelers that vote yes, no or nothing: a form labeler (regular expressions), a
gazetteer labeler and a context labeler. Nobody labelled these spans, so expectation maximisation
estimates how reliable each labeler is from how the votes agree over the whole corpus, and a final
classifier learns from the resulting probabilities.

All texts are read with built-in functions. What reaches the model fit is a count per combination
of votes and span features, of which there are at most a few thousand whatever the corpus holds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan.llm.spans import has_any, has_digit, match_spans, merged, tagged, without_overlaps

KINDS = ("email", "ip", "card", "phone")

# Where a run of characters can't match from its start it can't match from its middle, so each
# search starts at the beginning of a run, or where the match before it ended. Possessive
# quantifiers take whole runs in one step; both keep long texts linear.
_MAILBOX = "A-Za-z0-9._%+-"
EMAIL = rf"(?:(?<![{_MAILBOX}])|\G)[{_MAILBOX}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Señor", "Señora", "Monsieur", "Madame")
_AT, _DOT = r"\x20?[\[(](?:at|AT)[\])]\x20?", r"(?:\.|\x20?[\[(](?:dot|DOT)[\])]\x20?)"
_NUMBER_CANDIDATE = r"[0-9](?<![0-9A-Za-z.][0-9])(?:[\x20.()/-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])"
_HANDLE_CANDIDATE = rf"(?<![{_MAILBOX}])[{_MAILBOX}]{{1,64}}{_AT}[A-Za-z0-9-]+(?:{_DOT}[A-Za-z0-9-]+)+"
_NAME_CANDIDATE = rf"(?<!\p{{L}})(?:{'|'.join(TITLES)})\.?\x20\p{{Lu}}\p{{L}}+(?:\x20\p{{Lu}}\p{{L}}+)?"
#: Layouts of national phone and identity numbers.
NUMBER_FORMS = (r"[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}", r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
                r"0[0-9]{2,4}[\x20/-][0-9]{5,8}")
#: Common given names, and endings of mail domains.
GIVEN_NAMES = ("Ana", "Anna", "Carlos", "Claire", "David", "Elena", "Emma", "Hans", "Jean", "John", "José",
               "Juan", "Karl", "Laura", "Louis", "Lucia", "Maria", "Marie", "Mary", "Michael", "Paul",
               "Peter", "Pierre", "Robert", "Sarah", "Sophie", "Thomas")
MAIL_ENDINGS = ("com", "de", "edu", "es", "fr", "gov", "net", "org")
#: Words before a span that speak for personal data, and words that speak against it.
CLUES = ("born", "call", "card", "contact", "contacto", "correo", "email", "geboren", "kontakt", "mail",
         "mobile", "passport", "phone", "ssn", "tel", "telefon", "teléfono", "téléphone", "visa")
COUNTER_CLUES = ("article", "artikel", "invoice", "isbn", "issn", "item", "order", "page", "part", "rechnung",
                 "seite", "version")

_VOTES = ("form", "gazetteer", "context")
_FEATURES = ("candidate", *_VOTES, "length", "separated")
_DESCRIBED = "candidate:string,form:int,gazetteer:int,context:int,length:int,separated:int"


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits passes the check sum of payment cards."""
    places = F.split(F.reverse(digits), "")
    values = F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)


def fixed_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, payment cards and phone numbers, as tagged spans."""
    is_ip = lambda m: F.regexp_like(m, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
    found = (match_spans(text, EMAIL, where=has_any(text, "@")),
             match_spans(text, IP, is_ip, where=has_digit(text)),
             match_spans(text, CARD, _is_card, where=has_digit(text)),
             match_spans(text, PHONE, lambda m: F.length(_digits(m)).between(10, 15), where=has_any(text, "+")))
    return merged([tagged(s, kind, i) for i, (kind, s) in enumerate(zip(KINDS, found, strict=True))])


def _any_of(words: Sequence[str]) -> str:
    return rf"(?i)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"


def _vote(yes: Column, no: Column | None = None) -> Column:
    vote = F.when(yes, 1)
    return (vote.when(no, -1) if no is not None else vote).otherwise(0)


def _judge(gap: Column, match: Column) -> dict[str, Column]:
    """The labelers' votes on a candidate, and features of its form."""
    like = lambda text, pattern: F.regexp_like(text, F.lit(pattern))
    before = F.right(gap, F.lit(32))
    size = F.length(_digits(match))
    number = like(match, r"^[0-9]")
    handle = like(match, _AT)
    return {
        "candidate": F.when(number, "number").when(handle, "handle").otherwise("name"),
        "form": F.when(number, _vote(like(match, f"^(?:{'|'.join(NUMBER_FORMS)})$"), like(match, "^[0-9]+$")))
        .when(handle, _vote(like(match, rf"{_DOT}[A-Za-z]{{2,}}$"), F.lit(True)))
        .otherwise(_vote(like(match, r"\x20\p{Lu}\p{L}+\x20\p{Lu}\p{L}+$"))),
        "gazetteer": F.when(number, _vote(F.lit(False), like(match, r"^([0-9])\1+$|^(?:19|20)[0-9]{2}[.-/]")))
        .when(handle, _vote(like(match, rf"(?i){_DOT}(?:{'|'.join(MAIL_ENDINGS)})$"), F.lit(True)))
        .otherwise(_vote(like(match, _any_of(GIVEN_NAMES)))),
        "context": _vote(like(before, _any_of(CLUES)), like(before, _any_of(COUNTER_CLUES))),
        "length": F.when(size < 9, 0).when(size < 12, 1).when(size < 16, 2).otherwise(3),
        "separated": F.when(like(match, r"[\x20.()/-]"), 1).otherwise(0),
    }


def candidate_spans(text: Column) -> Column:
    """Other long numbers, masked addresses and titled names, with votes and features."""
    return F.concat(*[match_spans(text, pattern, None, _judge, _DESCRIBED, where) for pattern, where in (
        (_NUMBER_CANDIDATE, has_digit(text)), (_HANDLE_CANDIDATE, has_any(text, ("(at)", "(AT)", "[at]", "[AT]"))),
        (_NAME_CANDIDATE, has_any(text, [t + end for t in TITLES for end in (" ", ".")])))])


@dataclass(frozen=True)
class SpanModel:
    """``reliabilities``: for each labeler, the share of right votes among those it casts.
    ``weights``: of the classifier, by feature and value, with the intercept under ``""``."""

    reliabilities: dict[str, float]
    weights: dict[tuple[str, object], float]

    def accepts(self, span: Column) -> Column:
        score = F.lit(self.weights.get(("", ""), -1.0))
        for (name, value), weight in self.weights.items():
            if name:
                score = score + F.when(span[name] == F.lit(value), F.lit(weight)).otherwise(0.0)
        return score > 0


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def fit_from_counts(rows: Sequence[tuple[dict, int]], rounds: int = 50) -> SpanModel:
    """Fits the label model and the classifier from (features and votes, count) pairs.

    Labelers are taken to err independently given the truth. Each starts at 0.8 right votes; an
    expectation step gives every combination its probability of being personal data, and a
    maximisation step counts each labeler's right votes anew. One added right and wrong vote keep
    the shares off 0 and 1. The classifier is a logistic regression on those probabilities.
    """
    reliable = dict.fromkeys(_VOTES, 0.8)
    prior = dict.fromkeys({r["candidate"] for r, _ in rows}, 0.5)
    truth = [0.5] * len(rows)
    for _ in range(rounds):
        odds = {v: math.log(p / (1 - p)) for v, p in reliable.items()}
        truth = [_sigmoid(math.log(prior[r["candidate"]] / (1 - prior[r["candidate"]]))
                          + sum(odds[v] * r[v] for v in _VOTES)) for r, _ in rows]
        for kind in prior:
            own = [(t, n) for t, (r, n) in zip(truth, rows, strict=True) if r["candidate"] == kind]
            prior[kind] = (1 + sum(t * n for t, n in own)) / (2 + sum(n for _, n in own))
        for v in _VOTES:
            cast = [(t if r[v] > 0 else 1 - t, n) for t, (r, n) in zip(truth, rows, strict=True) if r[v]]
            right = (4 + sum(t * n for t, n in cast)) / (5 + sum(n for _, n in cast))
            reliable[v] = max(right, 0.5)  # a labeler is never read as its opposite
    weights: dict[tuple[str, object], float] = {("", ""): 0.0}
    for r, _ in rows:
        weights.update({(f, r[f]): 0.0 for f in _FEATURES})
    total = sum(n for _, n in rows) or 1
    for _ in range(400):
        step = dict.fromkeys(weights, 0.0)
        for t, (r, n) in zip(truth, rows, strict=True):
            own = [("", ""), *((f, r[f]) for f in _FEATURES)]
            error = (t - _sigmoid(sum(weights[k] for k in own))) * n / total
            for k in own:
                step[k] += error
        weights = {k: w + 2.0 * step[k] for k, w in weights.items()}
    return SpanModel(reliable, weights)


def fit_span_model(docs: DataFrame, text: str = "text") -> SpanModel:
    """Fits :class:`SpanModel` on the candidates of all documents. Without any, it accepts none."""
    spans = docs.select(F.explode(candidate_spans(F.col(text))).alias("s")).select("s.*")
    counts = spans.groupBy(*_FEATURES).count().orderBy(*_FEATURES).collect()
    if not counts:
        return SpanModel(dict.fromkeys(_VOTES, 0.8), {("", ""): -1.0})
    return fit_from_counts([(r.asDict(), r["count"]) for r in counts])


def find_personal_data(docs: DataFrame, text: str = "text", model: SpanModel | None = None) -> DataFrame:
    """Adds ``fixed_spans`` and ``personal_spans``, arrays of (start, order, end, kind) in text order.

    ``personal_spans`` holds all fixed spans and the accepted candidates that touch none of them.
    Null and empty texts have no spans. Repeated rows are judged alike. Columns of these names are
    replaced. The model is fitted on ``docs`` unless one is given.
    """
    model = model or fit_span_model(docs, text)
    more = F.transform(F.filter(candidate_spans(F.col(text)), model.accepts), lambda s: F.struct(
        s["start"].alias("start"), F.lit(len(KINDS)).alias("order"), s["end"].alias("end"),
        s["candidate"].alias("kind")))
    return (docs.withColumn("fixed_spans", fixed_spans(F.col(text)))
            .withColumn("personal_spans", more)
            .withColumn("personal_spans", merged([
                F.col("fixed_spans"), without_overlaps(F.col("personal_spans"), F.col("fixed_spans"))])))
