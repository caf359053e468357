"""Language identification by known words first, shorter and shorter character runs next.

A word that the training texts hold scores by its log frequency in each language. A
word they don't hold scores by its longest character runs that they do: five
characters, then four, down to one. A text's language is the one with the highest
sum over all its words.

Defined results: texts that are null or have no letter are ``und`` with score 0; so
are all texts when no training text has a language. Ties go to the language that
sorts first. Repeated rows are judged alike.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.columns import per_text
from dosewise.llm.sampling import bounded_sample

LONGEST_RUN = 5
TRAINING_DOCUMENTS = 3000
MOST_KNOWN_WORDS = 500_000
WORDS = re.compile(r"[^\W\d_]+")


def runs(word: str, length: int) -> list[str]:
    framed = f" {word} " if length > 1 else word
    return [framed[i:i + length] for i in range(len(framed) - length + 1)]


class LanguageModel:
    """Log frequencies per language of words and of character runs, by length."""

    def __init__(self, texts: list[tuple[str, str]], least_words: int = 2):
        words: dict[str, Counter] = defaultdict(Counter)
        for text, language in texts:
            words[language].update(WORDS.findall((text or "").lower()))
        self.languages = sorted(language for language, counts in words.items() if counts)
        tables = [{language: words[language] for language in self.languages}]
        for length in range(LONGEST_RUN, 0, -1):
            table: dict[str, Counter] = defaultdict(Counter)
            for language in self.languages:
                for word, count in words[language].items():
                    for run in runs(word, length):
                        table[language][run] += count
            tables.append(table)
        self.tables = [self._logs(table, least_words) for table in tables]

    def _logs(self, table: dict[str, Counter], least: int) -> dict[str, tuple]:
        names = sorted(set().union(*table.values())) if table else []
        counts = np.array([[table[language][name] for language in self.languages] for name in names], float)
        if not names:
            return {}
        logs = np.log((counts + 0.1) / (counts.sum(0) + 0.1 * len(names)))
        return {name: tuple(row) for name, row, total in zip(names, logs.tolist(), counts.sum(1)) if total >= least}

    def word(self, word: str) -> tuple:
        """Per language, the log frequency of a word or the mean of its longest known runs."""
        if word in self.tables[0]:
            return self.tables[0][word]
        for length, table in zip(range(LONGEST_RUN, 0, -1), self.tables[1:]):
            known = [table[run] for run in runs(word, length) if run in table]
            if known:
                return tuple(sum(column) / len(known) for column in zip(*known))
        return (0.0,) * len(self.languages)


class Judge:
    """Scores texts with a model, remembering the words it has met up to a bound."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.known: dict[str, tuple] = {}

    def __call__(self, text: str | None) -> tuple[str, float]:
        words = Counter(WORDS.findall((text or "").lower()))
        if not self.model.languages or not any(letter.isalpha() for word in words for letter in word):
            return "und", 0.0
        if len(self.known) > MOST_KNOWN_WORDS:
            self.known.clear()
        known = self.known
        table = []
        for word in words:
            scores = known.get(word)
            if scores is None:
                scores = known[word] = self.model.word(word)
            table.append(scores)
        total = np.fromiter(words.values(), float, len(words)) @ np.array(table)
        weights = np.exp(total - total.max())
        best = int(np.argmax(total))
        return self.model.languages[best], float(weights[best] / weights.sum())


def fit_languages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
                  limit: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Trains on about ``limit`` documents of each language, chosen by a hash of their ids."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(language_column).alias("language"), F.col(text_column).alias("text"))
    rows = bounded_sample(rows.where("language IS NOT NULL AND text IS NOT NULL"), "id", limit, by="language")
    return LanguageModel([(row.text, row.language) for row in rows.select("text", "language").toLocalIterator()])


def language(model: Broadcast) -> Callable[[Column], Column]:
    """Column function for a broadcast model: struct of ``lang`` and ``score``, the share of the best language."""
    state: list[Judge] = []

    def judge(text):
        if not state:
            state.append(Judge(model.value))
        return state[0](text)

    return per_text(judge, {"lang": "string", "score": "double"})
