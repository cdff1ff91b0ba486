"""Licence notices in documents, found by a trained paragraph classifier.

A logistic regression over sparse word n-grams names the licence family of a
paragraph, or none.  It is trained on the usual short notices and on other
paragraphs, among them a bounded sample of the corpus.  Its probabilities are
calibrated on paragraphs left out of the training, and a prediction counts only
if the paragraph also resembles a notice of that family and holds word pairs
that no other family has; otherwise the family is ``unknown``.

A line is a paragraph, and so are lines over which a sentence is wrapped, as in
the comment at the top of a source file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportforge.llm.license_notices import NOTICES, OTHER_PARAGRAPHS
from reportforge.llm.words import text_or_empty

# Longest word n-gram that is a feature.
NGRAM_WORDS = 3
# Corpus paragraphs in the class "none", from the documents with the smallest ids; a
# bounded sample of labelled rows, each of so many characters at most.
SAMPLE_PARAGRAPHS = 400
SAMPLE_CHARS = 2000
# Least share of a notice's word pairs that a paragraph must hold to confirm its family.
CONFIRM_OVERLAP = 0.6
# Least share of a notice's word pairs that only its family has.
CONFIRM_OWN = 0.5
# By how much wrapped lines must resemble a notice more than the best of them does alone.
WRAPPED_GAIN = 0.2
NONE, UNKNOWN = "none", "unknown"

_WORD = re.compile(r"[^\W_]+")
_DIGITS = re.compile(r"\d+")
# Comment marks around the text of a line.
_COMMENT = re.compile(r"\s*(?:(?:[#*;%|!>]+|//+[!/]*|/\*+|--+|<!--+|\(\*+|\"{3}|'{3}|dnl\b|rem\b)\s*)*", re.IGNORECASE)
_COMMENT_END = re.compile(r"(?:\s|\*+/|--+>|\*+\)|[*#|]|\"{3}|'{3})+\Z")
_SENTENCE_END = re.compile(r"[.!?:][)\"'\u201d\u2019]*\Z")
FOUND_SCHEMA = (
    "doc_id bigint, paragraph int, start bigint, length bigint, family string, predicted string, "
    "probability double, overlap double"
)


def words_of(text: str) -> list[str]:
    """Lower-case words; all numbers are alike, since a family has many versions."""
    return _WORD.findall(_DIGITS.sub("0", text.lower()))


def ngrams(text: str, longest: int = NGRAM_WORDS) -> set[str]:
    words = words_of(text)
    found = set(words)
    for n in range(2, longest + 1):
        found.update(map(" ".join, zip(*(words[i:] for i in range(n)), strict=False)))
    return found


def word_pairs(text: str) -> set[tuple[str, str]]:
    words = words_of(text)
    return set(zip(words, words[1:], strict=False))


@dataclass(frozen=True)
class Notice:
    """Word pairs of a known notice, those that no other family has, and those that name the family."""

    pairs: set[tuple[str, str]]
    own: set[tuple[str, str]]
    names: set[tuple[str, str]]

    def overlap(self, found: set[tuple[str, str]]) -> float:
        return len(self.pairs & found) / len(self.pairs)

    def confirmed_by(self, found: set[tuple[str, str]]) -> bool:
        """Whether a paragraph with the pairs ``found`` is this notice and not that of a licence with similar words."""
        if self.overlap(found) < CONFIRM_OVERLAP or len(self.own & found) < CONFIRM_OWN * len(self.own):
            return False
        return not self.names or not self.names.isdisjoint(found)


def known_notices() -> dict[str, list[Notice]]:
    """The notices of each family; pairs that two of them share and no other family has are its names."""
    pairs = {family: [word_pairs(text) for text in texts] for family, texts in NOTICES.items()}
    known = {}
    for family, texts in pairs.items():
        others = set().union(*(p for name, rest in pairs.items() if name != family for p in rest))
        held = Counter(pair for text in texts for pair in text - others)
        known[family] = [Notice(text, text - others, {p for p in text if held[p] > 1}) for text in texts]
    return known


@dataclass(frozen=True)
class LicenseModel:
    """Weights by n-gram and family, with the scale that calibrates the scores."""

    families: list[str]
    features: dict[str, int]
    weights: np.ndarray
    intercepts: np.ndarray
    scale: float = 1.0

    def scores(self, text: str) -> np.ndarray:
        known = [self.features[g] for g in ngrams(text) & self.features.keys()]
        return self.weights[:, known].sum(axis=1) + self.intercepts

    def probabilities(self, text: str) -> np.ndarray:
        scaled = self.scale * self.scores(text)
        raised = np.exp(scaled - scaled.max())
        return raised / raised.sum()


def _fit(spark: SparkSession, labelled: list[tuple[str, str]]) -> LicenseModel:
    families = [NONE, *NOTICES]
    # Only n-grams of notices are features, so ordinary prose has few or none.
    names = sorted(set().union(*(ngrams(text) for label, text in labelled if label != NONE)))
    features = {name: i for i, name in enumerate(names)}
    rows = [
        (float(families.index(label)), Vectors.sparse(len(names), {features[g]: 1.0 for g in ngrams(text) & features.keys()}))
        for label, text in labelled
    ]
    table = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    model = LogisticRegression(family="multinomial", regParam=0.002, maxIter=60, standardization=False).fit(table)
    return LicenseModel(families, features, model.coefficientMatrix.toArray(), model.interceptVector.toArray())


def train_classifier(spark: SparkSession, ordinary: list[str]) -> LicenseModel:
    """Train on the notices and on ``ordinary`` paragraphs, and calibrate on a part left out."""
    # A corpus paragraph that holds a whole notice isn't an example of ordinary text.
    notices = [word_pairs(t) for texts in NOTICES.values() for t in texts]
    ordinary = [t for t in ordinary if not any(len(n & word_pairs(t)) >= CONFIRM_OVERLAP * len(n) for n in notices)]
    labelled = [(family, text) for family, texts in NOTICES.items() for text in texts]
    labelled += [(NONE, text) for text in (*OTHER_PARAGRAPHS, *ordinary)]
    held_out = labelled[2::5]
    trial = _fit(spark, [row for i, row in enumerate(labelled) if i % 5 != 2])

    def loss(scale: float) -> float:
        scaled = LicenseModel(trial.families, trial.features, trial.weights, trial.intercepts, scale)
        return -sum(np.log(scaled.probabilities(text)[trial.families.index(label)]) for label, text in held_out)

    scale = min(np.geomspace(0.1, 10, 60), key=loss)
    whole = _fit(spark, labelled)
    return LicenseModel(whole.families, whole.features, whole.weights, whole.intercepts, scale)


@dataclass(frozen=True)
class Line:
    """A line without comment marks: its number, where its text starts, and the text."""

    number: int
    start: int
    text: str


def wrapped_lines(text: str) -> Iterator[list[Line]]:
    """Runs of two or more lines of which none but the last is blank or ends a sentence."""
    run: list[Line] = []
    at = 0
    for number, line in enumerate(text.split("\n")):
        skip = _COMMENT.match(line).end()
        bare = line[skip:]
        end = _COMMENT_END.search(bare) if bare and not bare[-1].isalnum() else None
        bare = bare[: end.start()] if end else bare
        if bare:
            run.append(Line(number, at + skip, bare))
        if not bare or _SENTENCE_END.search(bare[-4:]):
            if len(run) > 1:
                yield run
            run = []
        at += len(line) + 1
    if len(run) > 1:
        yield run


def ordinary_paragraphs(docs: DataFrame, count: int) -> list[str]:
    """The first ``count`` lines of the documents with the smallest ids, the same in every run."""
    known = docs.filter(F.col("doc_id").isNotNull() & (F.length("text") > 0)).select("doc_id", "text")
    # Only ids are read to find these documents, and only their texts are cut into lines.
    last = known.select("doc_id").orderBy("doc_id").limit(count).agg(F.max("doc_id")).first()[0]
    lines = known.filter(F.col("doc_id") <= F.lit(last)).select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    short = lines.filter(F.length("line").between(1, SAMPLE_CHARS))
    return [row.line for row in short.orderBy("doc_id", "line_no", "line").limit(count).collect()]


def scan_licenses(docs: DataFrame, sample_paragraphs: int = SAMPLE_PARAGRAPHS) -> DataFrame:
    """Find licence notices in ``docs(doc_id, text)``, one row per notice.

    Returns ``doc_id, paragraph`` (the number of its first line, from 0),
    ``start`` and ``length`` in code points, ``family`` (``unknown`` if no notice
    of the predicted family is similar; of equally likely families the first in
    ``NOTICES``), ``predicted, probability`` (that the
    paragraph is a licence notice at all) and ``overlap`` with the most similar
    notice.  Null and empty texts have no notices, repeated rows are scanned one
    by one, other columns are ignored and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    model = train_classifier(spark, ordinary_paragraphs(docs, sample_paragraphs))
    notices = known_notices()
    pairs = set().union(*(n.pairs for family in notices.values() for n in family))

    def judge(paragraph: str) -> tuple[str, str, float, float] | None:
        """Family, predicted family, probability and overlap of a notice."""
        found = word_pairs(paragraph)
        # A paragraph that shares no word pair with any notice is ordinary text.
        if pairs.isdisjoint(found):
            return None
        chances = model.probabilities(paragraph)
        if chances[0] >= 0.5:
            return None
        predicted = model.families[1 + int(np.argmax(chances[1:]))]
        overlap = max(n.overlap(found) for n in notices[predicted])
        confirmed = any(n.confirmed_by(found) for n in notices[predicted])
        return predicted if confirmed else UNKNOWN, predicted, float(1 - chances[0]), overlap

    def wrapped_notice(run: list[Line]) -> tuple[int, tuple[str, str, float, float]] | None:
        """Place in ``run`` of the line on which a notice begins, and what it is."""
        joined = word_pairs(" ".join(line.text for line in run))
        alone = [word_pairs(line.text) for line in run]
        best = None
        for notice in (n.pairs for family in notices.values() for n in family):
            whole = len(notice & joined) / len(notice)
            if whole < CONFIRM_OVERLAP or whole < WRAPPED_GAIN + max(len(notice & a) / len(notice) for a in alone):
                continue
            if best is None or (whole, len(notice)) > best[:2]:
                best = whole, len(notice), notice
        if best is None:
            return None
        # It begins with the lines before its fullest one that also hold parts of it, and its sentence ends with the run.
        hits = [len(best[2] & a) for a in alone]
        first = hits.index(max(hits))
        while first > 0 and hits[first - 1]:
            first -= 1
        judged = judge(" ".join(line.text for line in run[first:]))
        return (first, judged) if judged and judged[0] != UNKNOWN else None

    def notices_in(text: str) -> Iterator[tuple]:
        """``paragraph, start, length`` and judgement of each notice, in order."""
        single = {}
        start = 0
        for number, line in enumerate(text.split("\n")):
            if judged := judge(line):
                single[number] = (number, start, len(line), *judged)
            start += len(line) + 1
        for run in wrapped_lines(text):
            if found := wrapped_notice(run):
                first, last, judged = run[found[0]], run[-1], found[1]
                # Parts of the notice aren't notices of their own; a line that names another licence is.
                for number in range(first.number, last.number + 1):
                    if number in single and single[number][3] in (UNKNOWN, judged[0]):
                        del single[number]
                single[first.number - 0.5] = (first.number, first.start, last.start + len(last.text) - first.start, *judged)
        return (single[place] for place in sorted(single))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            rows = []
            for doc, text in zip(given.column(0).to_pylist(), given.column(1), strict=True):
                rows += [(doc, *notice) for notice in notices_in(text.as_py())]
            if rows:
                names = [part.split()[0] for part in FOUND_SCHEMA.split(", ")]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), pa.float64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.record_batch(columns, names=names)

    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")).mapInArrow(scan, FOUND_SCHEMA)
