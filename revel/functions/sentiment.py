"""Sentiment labelling of review text.

``classify_text`` runs a pluggable classifier over text in Arrow batches
(an iterator pandas UDF): the model is built once per Python worker by a
factory and reused for every batch that worker sees.  The classifier
returns a raw label string; ``sentiment_label`` maps it to ``positive``,
``negative`` or ``neutral`` on the JVM side.

``lexicon_model`` is the built-in English classifier: a word-list scorer
with simple negation handling.  Any factory returning a
``pandas.Series -> pandas.Series`` callable can replace it, for example one
that loads a pretrained transformer or ONNX model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

Model = Callable[[pd.Series], pd.Series]

# English opinion words used by the built-in lexicon classifier.
POSITIVE_WORDS = frozenset("""
good great excellent amazing awesome fantastic wonderful delicious tasty friendly
love loved lovely best perfect nice helpful fresh clean recommend recommended
outstanding superb pleasant enjoy enjoyed happy favorite favourite beautiful
fabulous incredible attentive cozy cosy yummy impressive brilliant polite quick
fast reasonable worth gem glad satisfied solid tender generous welcoming
""".split())
NEGATIVE_WORDS = frozenset("""
bad awful terrible horrible rude slow disgusting worst poor cold dirty bland
disappointing disappointed disappointment overpriced mediocre gross nasty stale
unfriendly hate hated never rotten burnt greasy soggy sick ugly noisy expensive
wrong broken waste wasted avoid angry annoying inedible undercooked overcooked
filthy smelly unhelpful lousy dreadful lukewarm sloppy careless unacceptable
""".split())
# Words that flip the polarity of the next few words.
NEGATORS = frozenset("not no nor cannot without hardly barely isn't wasn't aren't "
                     "weren't don't doesn't didn't won't wouldn't couldn't shouldn't "
                     "can't ain't".split())
NEGATION_SPAN = 3

_POSITIVE = pa.array(sorted(POSITIVE_WORDS))
_NEGATIVE = pa.array(sorted(NEGATIVE_WORDS))
_NEGATORS = pa.array(sorted(NEGATORS))


def _tokens(texts: pa.Array) -> pa.ListArray:
    """Lower-cased words of each text: runs of ``a-z`` and ``'``, with
    apostrophes trimmed from the ends; every other character separates."""
    low = pc.utf8_lower(texts)
    validity, offsets, data = low.buffers()
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    word = ((raw >= 97) & (raw <= 122)) | (raw == 39)
    spaced = np.where(word, raw, np.uint8(32)).astype(np.uint8)
    ascii_words = pa.StringArray.from_buffers(len(low), offsets, pa.py_buffer(spaced),
                                              validity, low.null_count, low.offset)
    return pc.ascii_split_whitespace(ascii_words)


def lexicon_scores(texts: pd.Series) -> np.ndarray:
    """Opinion score of each text: positive minus negative words, a word
    within ``NEGATION_SPAN`` words after a negator counting with the
    opposite sign.  Vectorised over the whole batch with Arrow and numpy."""
    lists = _tokens(pa.array(texts, type=pa.string(), from_pandas=True))
    flat = pc.utf8_trim(pc.list_flatten(lists), characters="'")
    parents = pc.list_parent_indices(lists).to_numpy()
    keep = pc.not_equal(flat, "")
    flat, parents = pc.filter(flat, keep), parents[keep.to_numpy(zero_copy_only=False)]

    def member(words):
        return pc.is_in(flat, value_set=words).to_numpy(zero_copy_only=False)

    negator = member(_NEGATORS)
    polarity = member(_POSITIVE).astype(np.int64) - member(_NEGATIVE).astype(np.int64)
    polarity[negator] = 0
    near = np.zeros(len(polarity), dtype=bool)
    for k in range(1, NEGATION_SPAN + 1):
        near[k:] |= negator[:-k] & (parents[k:] == parents[:-k])
    polarity = np.where(near, -polarity, polarity)
    return np.bincount(parents, weights=polarity, minlength=len(texts)).astype(np.int64)


def _lexicon_predict(texts: pd.Series) -> pd.Series:
    scores = lexicon_scores(texts)
    conf = np.minimum(0.5 + 0.1 * np.abs(scores), 0.99)
    labels = np.where(scores > 0, "POSITIVE", np.where(scores < 0, "NEGATIVE", "NEUTRAL"))
    out = [f"{lab} ({c:.4f})" if lab != "NEUTRAL" else str(lab) for lab, c in zip(labels, conf)]
    return pd.Series(out, index=texts.index, dtype=object).where(texts.notna(), None)


def lexicon_model() -> Model:
    """Factory of the built-in word-list classifier."""
    return _lexicon_predict


_LOADED: dict[str, Model] = {}


def _load(factory: Callable[[], Model]) -> Model:
    key = f"{getattr(factory, '__module__', '')}.{getattr(factory, '__qualname__', repr(factory))}"
    model = _LOADED.get(key)
    if model is None:
        model = _LOADED[key] = factory()
    return model


def classify_text(text, model_factory: Callable[[], Model] = lexicon_model) -> Column:
    """Raw classifier label for each text; null text gives null.

    The factory runs at most once per Python worker process.
    """
    @F.pandas_udf("string")
    def raw_label(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _load(model_factory)
        for texts in batches:
            yield model(texts)

    c = F.col(text) if isinstance(text, str) else text
    return raw_label(c)


def sentiment_label(raw) -> Column:
    """Label containing POSITIVE gives positive, else NEGATIVE gives negative,
    else neutral; a null label stays null.  Case-sensitive, on the label only."""
    r = F.col(raw) if isinstance(raw, str) else raw
    return (F.when(r.isNull(), F.lit(None).cast("string"))
            .when(r.contains("POSITIVE"), "positive")
            .when(r.contains("NEGATIVE"), "negative")
            .otherwise("neutral"))


def review_sentiment(text, model_factory: Callable[[], Model] = lexicon_model) -> Column:
    """``sentiment_label(classify_text(text))``."""
    return sentiment_label(classify_text(text, model_factory))
