"""Stop-word lists.

Two lists are in use, on purpose:

* the *model* list is Spark ML's default English list (181 words), which the
  classifier's stop-word stage removes;
* the *report* list extends it with number words, frequent filler words and a
  few leftover fragments, and is used by the term reports and word clouds.

The Spark list is stated here as text so that SQL statements and tests can use it
without a running JVM; a test checks it against
``StopWordsRemover.loadDefaultStopWords("english")``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover

# Spark ML's default English stop words (org/apache/spark/ml/feature/stopwords/english.txt), in file order.
SPARK_ENGLISH_STOP_WORDS: tuple[str, ...] = tuple(
    """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
    herself it its itself they them their theirs themselves what which who whom this that these those am is
    are was were be been being have has had having do does did doing a an the and but if or because as until
    while of at by for with about against between into through during before after above below to from up
    down in out on off over under again further then once here there when where why how all any both each
    few more most other some such no nor not only own same so than too very s t can will just don should now
    i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're
    they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't
    won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's
    there's what's when's where's who's why's would
    """.split()
)

# Numbers written out say how many, not what a text is about.
NUMBER_WORDS: tuple[str, ...] = tuple(
    """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty
    """.split()
)

# Words of time and order, which every category uses alike.
FILLER_WORDS: tuple[str, ...] = ("new", "also", "first", "second", "later")

# What splitting raw text at white space leaves of quotes, dashes and links.
FRAGMENT_WORDS: tuple[str, ...] = ("’s", "“", "”", "—", "http", "https", "")


def report_stop_words(extra: Iterable[str] | None = None, *, language: str = "english") -> list[str]:
    """The extended list for term reports, without repeats, in first-seen order.

    ``language`` names one of Spark's default lists, such as ``"italian"``; any
    but English needs a running session. ``extra`` words are appended; an empty
    or absent ``extra`` adds nothing.
    """
    base = SPARK_ENGLISH_STOP_WORDS if language == "english" else StopWordsRemover.loadDefaultStopWords(language)
    return list(dict.fromkeys([*base, *NUMBER_WORDS, *FILLER_WORDS, *FRAGMENT_WORDS, *(extra or [])]))
