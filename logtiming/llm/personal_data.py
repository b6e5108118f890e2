"""Personal data in whole texts: e-mail and IP addresses, card and phone numbers.

Exact rules give the base spans, which always stay.  Generators with high recall then propose more:
addresses written out ("ann at mail dot org"), numbers whose form is only near a rule's, and numbers
that a rule misses because the next one stands beside them.  A run of numbers is read in every way,
so that proposals may overlap.  Boosted trees score each by its format and the words before it.  Of
those that touch no base span and are above a threshold, calibrated for precision on rows kept out of
the fit, the longest are added, none over another.

No labels are needed.  The corpus's own base spans, also in rewritten forms (without "+", with other
separators, with "at" and "dot"), are the positive examples, and look-alikes (dates, versions, lists
of short numbers, single words around "at") are the negative ones.  A few reserved addresses and
numbers are added, so that kinds that are rare in the corpus are known too.

Defined results: null and empty texts have no spans; repeated documents each get their row; other
columns are ignored; an empty table gives an empty result.  Positions count code points.  All
patterns are possessive or single character classes, so long runs need neither stack nor retries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtiming.llm.boosted_trees import BoostedTrees, fit
from logtiming.llm.text_columns import bound

KINDS = ("email", "ip", "card", "phone")
#: Documents that the model is fitted on, chosen by a hash of their text.
FITTED_DOCUMENTS = 4000
#: Share of added spans that must be right on the rows kept out of the fit.
PRECISION = 0.98
CONTEXT = 24

_BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
_DOT = r"(?: ?[(\[] ?(?:dot|\.) ?[)\]] ?| dot |\.)"
_SPOKEN = r"[a-z0-9._%+-]{1,64}+(?: ?[(\[] ?(?:at|@) ?[)\]] ?| at | @ )[a-z0-9-]{1,64}+"
_FIRST = r"(?:\([0-9]{2,4}\)|[0-9]{2,4})"
_NEXT = r"(?:[ ./-]{1,2}\(?[0-9]{2,5}+\)?+(?![A-Za-z0-9]))"
#: Text that may hold several items of a kind side by side.
_RUNS = {
    "email": rf"(?i)(?<![a-z0-9._%+-]){_SPOKEN}(?:{_DOT}[a-z0-9-]{{1,64}}+){{1,8}}+",
    "ip": rf"(?i)(?<![0-9])[0-9]++(?:{_DOT}[0-9]++){{3,}}+",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": rf"{_BASE['phone']}|(?<![A-Za-z0-9+.(]){_FIRST}{_NEXT}{{2,}}+",
}
_ENDS = r"(?=[.)-]?(?:\x20|$))"
#: The items that may begin there, by their number of parts or digits.
_READINGS = {
    "email": [rf"(?i)^{_SPOKEN}(?:{_DOT}[a-z0-9-]{{1,64}}+){{{parts}}}" for parts in range(1, 9)],
    "ip": [rf"(?i)^[0-9]++(?:{_DOT}[0-9]++){{3}}"],
    "card": [rf"^[0-9]{{3}}(?:[\x20-]?[0-9]){{{digits - 3}}}(?![0-9])" for digits in range(14, 20)],
    "phone": [rf"^\+[0-9](?:[\x20().-]{{0,3}}[0-9]){{{digits - 1}}}{_ENDS}" for digits in range(10, 16)]
    + [rf"^{_FIRST}{_NEXT}{{{parts}}}{_ENDS}" for parts in range(2, 6)],
}
#: No reading is longer, and none is cut by it: an address has at most ten parts of 64 characters.
_LONGEST = 800
#: Reserved for examples; in the fit beside the corpus's own.
_RESERVED = "ann@example.com, 192.0.2.146, 203.0.113.27, 4111111111111111, 5555 5555 5555 4444, +1 (202) 555-0143"
_WORDS = {
    "email": r"(?i)(?:mail|contact|write|kontakt|correo|courriel)",
    "ip": r"(?i)(?:\bip|addr|host|server)",
    "card": r"(?i)(?:card|karte|tarjeta|carte|visa|pay)",
    "phone": r"(?i)(?:phone|tel|call|mobile|fax|cell|handy|anruf|ruf|llam|appel)",
}
FEATURES = ("kind", "digits", "separators", "marked", "cue", "letters", "ends")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def doubled(digit: Column, at: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(at % 2 == 1, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(digit.cast("int"))

    values = F.transform(F.split(F.reverse(digits), ""), doubled)
    return F.aggregate(values, F.lit(0), lambda total, value: total + F.coalesce(value, F.lit(0))) % 10 == 0


def _is_valid(kind: str, text: Column) -> Column:
    digits = _digits(text)
    if kind == "ip":
        return text.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & _passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Each match as (start, place of its kind, end, text, before), left to right."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,place:int,end:int,text:string,before:string>>").alias("found"))

    def located(parts: Column) -> Column:
        def placed(state: Column, part: Column) -> Column:
            begin = state["at"] + F.length(part["gap"])
            end = begin + F.length(part["match"])
            found = F.struct(
                begin.alias("start"), F.lit(KINDS.index(kind)).alias("place"), end.alias("end"),
                part["match"].alias("text"), F.right(part["gap"], F.lit(CONTEXT)).alias("before"),
            )
            return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

        return F.aggregate(parts, start, placed, lambda state: state["found"])

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    return bound(F.arrays_zip(matches.alias("match"), F.slice(gaps, F.lit(1), F.size(matches)).alias("gap")), located)


def base_spans(text: Column) -> Column:
    """The spans that the exact rules find, by start, then kind."""

    def valid(kind: str) -> Column:
        return F.filter(_matches(text, _BASE[kind], kind), lambda span: _is_valid(kind, span["text"]))

    return F.sort_array(F.concat(*[valid(kind) for kind in KINDS]))


def _overlap(one: Column, other: Column) -> Column:
    return (one["start"] < other["end"]) & (other["start"] < one["end"])


def _readings(run: Column, kind: str) -> Column:
    """Every item of a kind that a run may hold, also where they overlap."""

    def starts(marks: Column) -> Column:
        """An address begins with its run, a phone number also after a space, others at each group of digits."""

        def begins(mark: Column, at: Column) -> Column:
            last = F.get(marks, at - 1)
            after = {"email": F.lit(False), "phone": (last == " ") & mark.rlike("[0-9+(]")}.get(kind, mark.rlike("[0-9]") & ~last.rlike("[0-9]"))
            return F.when((at == 0) | after, at)

        return F.filter(F.transform(marks, begins), lambda at: at.isNotNull())

    def beginning(at: Column) -> Column:
        start = run["start"] + at
        near = F.least(at, F.lit(CONTEXT))
        before = F.right(F.concat(run["before"], F.substr(run["text"], at - near + 1, near)), F.lit(CONTEXT))

        def item(text: Column) -> Column:
            return F.struct(start.alias("start"), run["place"].alias("place"), (start + F.length(text)).alias("end"), text.alias("text"), before.alias("before"))

        rest = F.substr(run["text"], at + 1, F.lit(_LONGEST))
        texts = bound(rest, lambda rest: F.array(*[F.regexp_extract(rest, pattern, 0) for pattern in _READINGS[kind]]))
        return F.transform(F.filter(texts, lambda text: (text != "") & _may_be(kind, text)), item)

    return F.flatten(F.transform(bound(F.split(run["text"], ""), starts), beginning))


def _may_be(kind: str, text: Column) -> Column:
    if kind == "ip":
        return _is_valid(kind, F.regexp_replace(text, "[^0-9]+", "."))
    if kind == "phone":
        return F.length(_digits(text)).between(7, 15)
    return _is_valid(kind, text)


def proposed_spans(text: Column, base: Column) -> Column:
    """Readings of all runs that touch no base span."""

    def proposed(kind: str) -> Column:
        runs = F.filter(_matches(text, _RUNS[kind], kind), lambda run: ~F.exists(base, lambda known: (known["start"] <= run["start"]) & (run["end"] <= known["end"])))
        return F.flatten(F.transform(runs, lambda run: _readings(run, kind)))

    return F.filter(F.concat(*[proposed(kind) for kind in KINDS]), lambda span: ~F.exists(base, lambda known: _overlap(span, known)))


def _features(span: Column) -> Column:
    """What the trees see of a span: small whole numbers, in the order of ``FEATURES``."""
    said = span["text"]
    is_email = span["place"] == KINDS.index("email")
    cue = F.lit(False)
    for kind, words in _WORDS.items():
        cue = F.when(span["place"] == KINDS.index(kind), span["before"].rlike(words)).otherwise(cue)
    return F.array(
        span["place"],
        # Digits in an address say nothing, and the corpus's own may all have some.
        F.when(is_email, 0).otherwise(F.least(F.length(_digits(said)), F.lit(20))),
        F.least(F.length(F.regexp_replace(said, "[^ ()./-]", "")), F.lit(12)),
        said.rlike(r"[(\[]").cast("int"),
        cue.cast("int"),
        F.least(F.length(F.regexp_replace(said, "[^A-Za-z]", "")), F.lit(30)),
        said.rlike(r"(?i)(?:\.|dot ?[)\]]? ?)(?:com|net|org|edu|gov|info|io|de|fr|es|uk|eu)$").cast("int"),
    ).cast("array<double>")


def _rewritten(span: Column) -> Column:
    """A base span in forms that no exact rule covers, and in look-alike forms that are no personal data."""

    def labelled(text: Column, before: Column, label: int, place: Column = span["place"]) -> Column:
        return F.struct(place.alias("place"), text.alias("text"), before.alias("before"), F.lit(label).alias("label"))

    said, before = span["text"], span["before"]
    spoken = F.regexp_replace(F.regexp_replace(said, "@", " at "), r"\.", " dot ")
    digits = _digits(said)
    emails = F.array(
        labelled(spoken, before, 1), labelled(F.regexp_replace(said, "@", " (at) "), before, 1), labelled(F.regexp_replace(said, "@", " @ "), before, 1),
        # Plain prose around "at": words, and no ending that names a domain.
        labelled(F.lit("was at home.Then"), before, 0), labelled(F.lit("look at this.It"), before, 0),
    )
    local = F.regexp_replace(said, r"^\+[0-9]+ ?", "")
    phones = F.array(
        labelled(local, F.lit("call "), 1),
        labelled(local, before, 1),
        labelled(F.regexp_replace(local, "[()]", ""), F.lit("call "), 1),
        labelled(F.regexp_replace(local, "[()]", ""), before, 1),
        labelled(F.regexp_replace(F.regexp_replace(said, r"^\+", ""), r"[() ]+", "-"), F.lit("phone "), 1),
        labelled(said, before, 1),
        # With the number that follows.
        labelled(F.concat(said, F.lit(" 190")), before, 0), labelled(F.concat(said, F.lit(" 19")), before, 0),
        # Dates, versions and counts.
        labelled(F.concat(F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 2), F.lit("-"), F.substring(digits, 7, 2)), before, 0),
        labelled(F.concat_ws(" ", F.substring(digits, 1, 3), F.substring(digits, 4, 3), F.substring(digits, 7, 2)), before, 0),
        labelled(F.concat_ws("-", *[F.substring(digits, k, 4) for k in (1, 3, 5, 7)]), before, 0),
    )
    ips = F.array(
        labelled(said, before, 1), labelled(F.regexp_replace(said, r"\.", "[.]"), before, 1), labelled(F.regexp_replace(said, r"\.", " dot "), before, 1),
        # Versions and sections.
        labelled(F.regexp_replace(said, "([0-9])[0-9]*", "$1"), before, 0),
    )

    def grouped(size: int) -> Column:
        return F.regexp_replace(digits, f"([0-9]{{{size}}})(?=[0-9])", "$1 ")

    # Lists of short numbers may have right check digits too.
    cards = F.array(
        labelled(said, before, 1), labelled(digits, before, 1), labelled(grouped(4), before, 1), *[labelled(grouped(size), before, 0) for size in (1, 2, 3)],
        # The groups of a card are no phone number.
        *[labelled(F.substring(grouped(4), 1, size), before, 0, F.lit(KINDS.index("phone"))) for size in (14, 19)],
    )
    made = {"email": emails, "ip": ips, "card": cards, "phone": phones}
    return F.element_at(F.array(*[F.when(span["place"] == place, made[kind]) for place, kind in enumerate(KINDS)]), span["place"] + 1)


@dataclass(frozen=True)
class SpanModel:
    """Scores proposals; a kind without enough evidence has a threshold that nothing reaches."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def rated(self, span: Column) -> Column:
        """The span's score, or null where it is below its kind's threshold."""

        def judged(features: Column) -> Column:
            score = self.trees.column(lambda at: F.get(features, F.lit(at)))
            limits = F.lit(2.0)
            for kind, limit in self.thresholds.items():
                limits = F.when(F.get(features, F.lit(0)) == KINDS.index(kind), limit).otherwise(limits)
            return bound(score, lambda score: F.when(score >= limits, score))

        return bound(_features(span), judged)


def fit_spans(docs: DataFrame, documents: int = FITTED_DOCUMENTS, precision: float = PRECISION) -> SpanModel:
    """Fit on the base spans of about ``documents`` documents, a fifth of them for the thresholds.

    Documents are picked by a hash, each where it lies; only counts of their spans' features are collected.
    """
    able = docs.where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("doc_id", "text").alias("order"))
    share = min(1.0, documents / max(1, able.count()))
    sample = able.where(F.pmod("order", F.lit(1 << 30)) < int(share * (1 << 30)))
    reserved = docs.sparkSession.range(5).select(F.lit(_RESERVED).alias("text"), F.col("id").alias("order"))
    examples = (
        sample.union(reserved).select("order", F.explode(base_spans(F.col("text"))).alias("span"))
        .select("order", F.explode(_rewritten(F.col("span"))).alias("example"))
        .select(F.pmod("order", F.lit(5)).alias("fold"), "example.label", _features(F.col("example")).alias("features"))
        .groupBy("fold", "label", "features")
        .count()
        .collect()
    )
    examples.sort(key=lambda row: (row.fold, row.label, row.features))
    rows = np.array([row.features for row in examples])
    labels, folds = np.array([row.label for row in examples], dtype=float), np.array([row.fold for row in examples])
    weights = np.array([row["count"] for row in examples])
    fitted = folds != 0
    model = fit(rows[fitted], labels[fitted])
    thresholds = {}
    for kind in KINDS:
        kept = (~fitted) & (rows[:, 0] == KINDS.index(kind))
        scores = model.score(rows[kept])
        right = [
            limit for limit in np.unique(scores)
            if weights[kept][scores >= limit] @ labels[kept][scores >= limit] >= precision * weights[kept][scores >= limit].sum()
        ]
        # A little lower than the score itself, as the column may round another way.
        thresholds[kind] = max(0.5, float(min(right)) - 1e-9) if right else math.inf
    return SpanModel(model, {kind: limit for kind, limit in thresholds.items() if limit < math.inf})


def personal_spans(text: Column, model: SpanModel) -> Column:
    """(base, spans): what the exact rules find, and all of it with the accepted proposals."""

    none = F.array().cast("array<struct<start:int,place:int,end:int,text:string,before:string>>")

    def joined(base: Column) -> Column:
        def ranked(span: Column) -> Column:
            return F.struct((span["start"] - span["end"]).alias("size"), (-model.rated(span)).alias("score"), span.alias("span"))

        def added(kept: Column, rated: Column) -> Column:
            span = rated["span"]
            return F.when(F.exists(kept, lambda other: _overlap(span, other)), kept).otherwise(F.concat(kept, F.array(span)))

        ordered = F.sort_array(F.filter(F.transform(proposed_spans(text, base), ranked), lambda rated: rated["score"].isNotNull()))
        return F.struct(base.alias("base"), F.sort_array(F.concat(base, F.aggregate(ordered, none, added))).alias("spans"))

    # Every pattern needs a digit, an "@" or an "at".
    asked = F.when(text.rlike(r"[0-9@]|(?i:\bat\b)"), bound(base_spans(text), joined))
    return F.coalesce(asked, F.struct(none.alias("base"), none.alias("spans")))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(names, span["place"]), span["start"], span["end"])), ",")


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Per document (doc_id, text): counts of base spans by kind, their digest, and all spans."""
    model = model or fit_spans(docs)
    found = docs.select("doc_id", personal_spans(F.col("text"), model).alias("found"))

    def count(place: int) -> Column:
        return F.size(F.filter("found.base", lambda span: span["place"] == place)).cast("bigint")

    counts = [count(place).alias(f"n_{kind}") for place, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("found.base")), 256).alias("base_sha256"), _listed(F.col("found.spans")).alias("spans"))


def redact(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """The documents with each span of personal data replaced by its kind, as in ``<email>``."""
    model = model or fit_spans(docs)
    names = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replaced(text: Column, spans: Column) -> Column:
        def cut(state: Column, span: Column) -> Column:
            gap = F.substr(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
            name = F.when(span["start"] >= state["at"], F.get(names, span["place"])).otherwise("")
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], F.array(gap, name)).alias("parts"))

        return F.aggregate(
            spans, start, cut, lambda state: F.concat(F.array_join(state["parts"], ""), F.substr(text, state["at"] + 1, F.length(text)))
        )

    found = docs.withColumn("text", bound(personal_spans(F.col("text"), model)["spans"], lambda spans: F.when(F.size(spans) > 0, replaced(F.col("text"), spans)).otherwise(F.col("text"))))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return found
