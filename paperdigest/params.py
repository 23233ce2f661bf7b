"""Fixed texts and run parameters shared by every job.

Values that decide results (wanted categories, markers, citation pattern,
templates, disclaimers, window sizes) live here so that every operator agrees
on them. Run parameters are plain dataclasses: a job never reads the clock, it
is always told its run time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The eight wanted category codes, compared exactly (case and white space count).
WANTED_CATEGORIES = ("cs.AI", "cs.LG", "cs.CL", "cs.CV", "cs.NE", "stat.ML", "cs.IR", "cs.DB")

# Markers the reduce model wraps its post in.
POST_START = "<<<POST_START>>>"
POST_END = "<<<POST_END>>>"

# Citation tag: '[arXiv:' + 4 digits + '.' + at least 4 digits + letters, digits, '_' or '-' + ']'.
# Digits and letters are Unicode classes; 'arXiv' is case-sensitive.
CITATION_PATTERN = r"\[arXiv:(\p{Nd}{4}\.\p{Nd}{4,}[\p{L}\p{Nd}_\-]*)\]"

# Unicode white space as in Python's str.isspace: ASCII controls 9-13 and 28-31,
# space, next line, no-break space and the Unicode space separators.
WHITE_SPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# Separators of the map context items and of the reduce context reports.
MAP_ITEM_SEPARATOR = "\n\n---\n\n"
REDUCE_REPORT_SEPARATOR = "\n\n========\n\n"
MISSING_ID = "UNKNOWN_ID"

# Word windows used to cut a paper text into index nodes.
WINDOW_WORDS = 200
WINDOW_STEP = 170
WINDOW_MIN_TAIL = 30

# Hashed embedding width.
EMBED_DIM = 64

# Retrieval sizes: map-reduce top k, chunk size, single-pass report k with and without a day.
MAP_REDUCE_K = 100
CHUNK_SIZE = 20
REPORT_K_DAY = 20
REPORT_K_ALL = 50
CONTEXT_BUDGET_CHARS = 4000

# Instruction templates; '{context_str}' is replaced by the context verbatim.
MAP_PROMPT_TEMPLATE = """Below are new papers, each headed by its tag in square brackets.
Pick the two or three that matter most. Write one or two sentences on what each
one adds, and end them with the tag of the paper, for example [arXiv:2405.01234].

{context_str}
"""

REDUCE_PROMPT_TEMPLATE = """Write one post for engineers about the newest research, from the summaries below.
A line of equal signs stands between two summaries.

- Use at least three of the summaries.
- Keep the tag of every paper you mention, for example [arXiv:2405.01234].
- Mention a paper once, even when several summaries name it.
- Write no list of sources.
- Put <<<POST_START>>> before the post and <<<POST_END>>> behind it, and nothing outside.

{context_str}
"""

REPORT_PROMPT_TEMPLATE = """Answer the question from the paper texts below and from nothing else.

Question: {query_str}

Paper texts:
{context_str}
"""

# Per-language disclaimer put in front of a post and the date footer label after it.
DISCLAIMERS = {
    "en": "*Written by a language model from paper abstracts; check the papers before you rely on it.*\n\n---\n\n",
    "tr": "*Makale özetlerinden bir dil modeliyle yazıldı; kullanmadan önce makalelere bakın.*\n\n---\n\n",
}
FOOTER_LABELS = {"en": "Posted on", "tr": "Yayın tarihi"}
FILE_PREFIXES = {"en": "EN", "tr": "TR"}
TARGET_LANG = "tr"


@dataclass(frozen=True)
class RunParams:
    """When a run happens and how far back it looks.

    ``run_ts`` is a UTC wall-clock time without zone. The fetch window is
    ``[run_ts - days_ago days, run_ts]``, both ends included, at second
    precision; the report day is the calendar day before ``run_ts``.
    """

    run_ts: dt.datetime = dt.datetime(2024, 5, 15, 12, 0, 0)
    days_ago: int = 7

    @property
    def window_start(self) -> dt.datetime:
        return (self.run_ts - dt.timedelta(days=self.days_ago)).replace(microsecond=0)

    @property
    def window_end(self) -> dt.datetime:
        return self.run_ts.replace(microsecond=0)

    @property
    def report_day(self) -> dt.date:
        return self.run_ts.date() - dt.timedelta(days=1)

    @property
    def processed_at_text(self) -> str:
        return self.run_ts.replace(microsecond=0).isoformat()


DEFAULT_RUN = RunParams()
DAILY_RUN = RunParams(days_ago=1)
