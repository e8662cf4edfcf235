"""chatsieve: screen large collections of forum and chat posts with Spark.

The library loads posts, drops invalid rows, tokenizes and filters the text,
keeps the posts that mention a set of topic keywords, selects each sender's
longest qualifying post, renders the results as MIME e-mail on the executors,
and builds a corpus vocabulary and LDA topics. Every step is a DataFrame
transformation on Spark's public API.
"""

from chatsieve.config import ScreenParams

__all__ = ["ScreenParams"]
