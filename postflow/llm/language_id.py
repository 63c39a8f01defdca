"""The language of web pages, from their text and from what surrounds it.

Bayes' rule puts four kinds of evidence together: how likely the text's character triples
are in each language, which language the markup declares, the suffix of the address, and
the languages of the other pages on the same host. What a declaration or suffix is worth
is learned from the pages themselves: counts of text-only guesses, weighted by their
certainty. The prior of a host is smoothed towards that of its domain, and this one
towards all pages, so that a host with few pages leans on its neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.text_runs import LOWER, Texts, text_slices
from postflow.session import RunTables

_CELLS = 1 << 15
#: Neighbouring triples repeat each other's evidence: a text counts as so many at most.
_INDEPENDENT = 60
#: Pages that a domain's (or all pages') languages weigh in the prior below it.
_STRENGTH = 5.0


@dataclass
class TextModel:
    """Log probabilities of hashed character triples, one row for each language."""

    languages: list[str]
    table: np.ndarray


def _triples(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all byte triples, and the bounds of each text's own."""
    data = LOWER[texts.data].astype(np.uint32)
    cells = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(17)
    sizes = np.maximum(np.diff(texts.offsets) - 2, 0)
    inside = np.repeat(texts.offsets[:-1] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return cells[inside], np.concatenate([[0], np.cumsum(sizes)])


def train_text_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", max_docs: int = 4000) -> TextModel:
    """Fit on at most `max_docs` documents with a known language, chosen by a hash of the id."""
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    chosen = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).orderBy(F.xxhash64("id"), "id").limit(max_docs)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text IS NOT NULL")
    sample = texts.join(F.broadcast(chosen), "id").select("text", "lang").toArrow().to_pydict()
    languages = sorted(set(sample["lang"])) or ["und"]
    counts = np.full((len(languages), _CELLS), 0.1)
    for k, lang in enumerate(languages):
        for part in text_slices(pa.array([t for t, own in zip(sample["text"], sample["lang"]) if own == lang], pa.string())):
            if len(part.data) > 2:
                counts[k] += np.bincount(_triples(part)[0], minlength=_CELLS)
    return TextModel(languages, np.log(counts / counts.sum(1, keepdims=True)))


def text_likelihoods(text: Column | str, model: TextModel) -> Column:
    """Log likelihood of a text in each of the model's languages; zeros without text."""
    table = model.table

    @F.arrow_udf("array<double>")
    def score(column: pa.Array) -> pa.Array:
        rows = [np.zeros((0, len(table)))]
        for texts in text_slices(column):
            if len(texts.data) < 3:
                rows.append(np.zeros((len(texts.offsets) - 1, len(table))))
                continue
            cells, bounds = _triples(texts)
            size = np.maximum(np.diff(bounds), 1)
            sums = [np.diff(np.concatenate([[0.0], np.cumsum(row[cells])])[bounds]) for row in table]
            rows.append(np.stack(sums, 1) / size[:, None] * np.minimum(size, _INDEPENDENT)[:, None])
        flat = np.concatenate(rows)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, flat.size + 1, len(table), dtype=np.int32)), pa.array(flat.ravel()))

    return score(text)


def visible_text(html: Column | str) -> Column:
    """The text of a page without scripts, styles, comments, tags and entities."""
    hidden = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>|&#?\w+;"
    return F.regexp_replace(html, hidden, " ")


def identify_languages(
    pages: DataFrame, model: TextModel, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """One row for each page: `id_col`, `lang`, its `probability`, and `text_lang`, the
    guess from the text alone (null without text).

    Missing evidence (no text, declaration or address) counts as a value of its own, as
    likely as the pages show. Ids may be null or repeated. Other columns are ignored.
    """
    tables = RunTables(pages.sparkSession, "language_id")
    n = len(model.languages)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce(F.col(html_col), F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    seen = pages.select(
        F.col(id_col).alias("id"), host.alias("host"), declared.alias("declared"),
        text_likelihoods(visible_text(html_col), model).alias("text"),
    )
    seen = seen.withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("domain", F.substring_index("host", ".", -2))
    top = F.array_max("text")
    weights = F.transform("text", lambda x: F.exp(x - top))
    seen = seen.withColumn("_weights", weights).withColumn("_sum", F.aggregate("_weights", F.lit(0.0), lambda a, x: a + x))
    seen = seen.withColumn("guess", F.transform("_weights", lambda w: w / F.col("_sum"))).drop("_weights", "_sum")
    seen, _ = tables.cut(seen)

    def counts(*by: str) -> DataFrame:
        """Sums of the guesses for each value of the columns, one for each language."""
        name = by[0] if by else "all"
        return seen.groupBy(*by).agg(F.array(*[F.sum(F.get("guess", F.lit(k))) for k in range(n)]).alias(f"{name}_counts"))

    total = [max(x or 0.0, 1e-9) for x in (counts().first() or [[0.0] * n])[0]]
    everyone = F.array(*[F.lit(x / sum(total)) for x in total])
    rows = seen
    for name in ("declared", "suffix", "domain", "host"):
        rows = rows.join(counts(name), name)

    def prior(own: str, above: Column) -> Column:
        """Languages of the other pages here, smoothed by those of the level above."""
        size = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.transform(F.arrays_zip(F.col(own).alias("c"), F.col("guess").alias("g"), above.alias("p")),
                           lambda x: (F.greatest(x["c"] - x["g"], F.lit(0.0)) + _STRENGTH * x["p"]) / (F.greatest(size - 1, F.lit(0.0)) + _STRENGTH))

    rows = rows.withColumn("domain_prior", prior("domain_counts", everyone))
    rows = rows.withColumn("host_prior", prior("host_counts", F.col("domain_prior")))
    # How often a language's pages carry this declaration or suffix, one more page assumed.
    score = F.array(*[
        F.get("text", F.lit(k)) + F.log(F.get("host_prior", F.lit(k)))
        + F.log((F.get("declared_counts", F.lit(k)) + 0.5) / (total[k] + 1)) + F.log((F.get("suffix_counts", F.lit(k)) + 0.5) / (total[k] + 1))
        for k in range(n)
    ])
    names = F.array(*[F.lit(x) for x in model.languages])
    rows = rows.withColumn("score", score).withColumn("best", F.array_max("score"))
    share = 1 / F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))
    return rows.select(
        F.col("id").alias(id_col), F.get(names, F.array_position("score", F.col("best")).cast("int") - 1).alias("lang"), share.alias("probability"),
        F.when(F.array_max("text") < 0, F.get(names, F.array_position("text", F.array_max("text")).cast("int") - 1)).alias("text_lang"),
    )
