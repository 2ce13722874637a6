"""The lexicon's sentiment rule as a model for one text at a time.

An example of a model for ``model_enrich``: it gives the class that
``sentiment.sentiment_classify`` gives, and raises for a text that has no
letter, about which it can say nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from chorus.functions.shipping import ship_by_value
from chorus.functions.sizing import LOOKUP_ROW_LIMIT
from chorus.operators.sentiment import CLAUSE_BREAKS, NEGATORS, lexicon_table


def lexicon_model(lexicon: DataFrame, max_words: int = LOOKUP_ROW_LIMIT) -> Callable[[], Callable[[str | None], str]]:
    """A factory of the model; a lexicon of more than ``max_words`` words is refused."""
    words = lexicon_table(lexicon).limit(max_words + 1).collect()
    if len(words) > max_words:
        raise ValueError(f"the lexicon has more than {max_words} words")
    polarity = {r["word"]: r["polarity"] for r in words if r["polarity"]}

    def load() -> Callable[[str | None], str]:
        breaks, word = re.compile(CLAUSE_BREAKS), re.compile("[a-z']+")

        def label(text: str | None) -> str:
            if not any(c.isalpha() for c in text or ""):
                raise ValueError("the text has no letter")
            positive = set()
            for clause in breaks.split(text.lower().replace("’", "'")):
                found = [w for w in (x.strip("'") for x in word.findall(clause)) if w]
                for i, w in enumerate(found):
                    if w in polarity:
                        negated = any(x in NEGATORS or x.endswith("n't") for x in found[max(0, i - 2) : i])
                        positive.add((polarity[w] > 0) != negated)
            if len(positive) == 2:
                return "mixed"
            return "neutral" if not positive else "positive" if True in positive else "negative"

        return label

    return load


ship_by_value(__name__)
