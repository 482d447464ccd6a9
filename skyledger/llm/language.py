"""Language identification by code length.

One byte-context model per language (``ppm``) is trained on labelled texts. A
text's language is the one whose model gives it the shortest code. Contexts are equally
long however much text there is to learn from. The models' size is bounded by the byte
strings that a language's spelling allows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import ppm
from skyledger.llm.batches import map_texts

ORDER = 3
UNKNOWN = "und"


class LanguageModel:
    """Languages and their byte models; ``language`` names the training rows' label column."""

    def __init__(self, labelled: DataFrame, language: str = "lang", order: int = ORDER):
        known = labelled.where(F.col(language).isNotNull() & F.col("text").isNotNull())
        self.languages = sorted(r[0] for r in known.select(language).distinct().collect())
        number = F.array_position(F.array(*map(F.lit, self.languages)), F.col(language)) - 1
        rows = known.select(number.cast("int").alias("label"), "text") if self.languages else \
            labelled.select(F.lit(0).alias("label"), "text").where("false")
        self.model = ppm.train(rows, len(self.languages), order) if self.languages else None

    def predict(self, docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """``docs`` with ``lang_pred`` and ``score``, its probability if all languages are equally likely.

        A null text, one without a letter, or any text if nothing was learned, is
        ``und`` with score 0. Equal code lengths go to the first language by name.
        ``keep`` names the columns of ``docs`` to return, all by default.
        """
        names = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
        model, languages = self.model, self.languages
        if not languages:
            return docs.select(*(f"`{c}`" for c in names), F.lit(UNKNOWN).alias("lang_pred"),
                               F.lit(0.0).alias("score"))

        def setup():
            model.prepare()

            def work(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list:
                scores = model.score(data, offsets)
                best = scores.argmax(1)
                odds = 10 ** np.maximum(scores - scores.max(1, keepdims=True), -300)
                known = rows.column("_letters").to_numpy(zero_copy_only=False)
                return [[languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                        np.where(known, 1 / odds.sum(1), 0.0)]
            return work
        marked = docs.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
        return map_texts(marked, setup, "lang_pred string, score double", keep=names, needs=("_letters",))
