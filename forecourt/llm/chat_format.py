"""One chat format for conversation records that come in many layouts.

A record's fingerprint is a hash of the nested field paths that it has. It selects
one of the declared layouts, which say where turns, roles and texts are. The
canonical turns are written with a template whose marks can't be confused with
text, together with a mask of what a model should learn. Only DataFrame
operations are used.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from hashlib import md5
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.spans import let

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What follows the first character of strings that this or other templates give a meaning, such as <|im_end|>, </s> or [/INST].
_CONTROL = r"(?=\|[A-Za-z0-9_]+\|>|/?s>|/?INST\])"
LEARNED = "assistant"

_TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Messages:
    """Turns are the entries of the list ``at``, with their role and text in two fields; ``roles`` renames roles."""

    name: str
    at: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict)

    def required(self) -> list[str]:
        return [self.at]

    def optional(self) -> list[str]:
        return [f"{self.at}[].{self.role}", f"{self.at}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        def renamed(role: Column) -> Column:
            return reduce(lambda rest, r: F.when(role == r[0], r[1]).otherwise(rest), self.roles.items(), role)

        def turn(m: Column) -> Column:
            return F.struct(F.coalesce(renamed(m[self.role]), F.lit("")).alias("role"), F.coalesce(m[self.text], F.lit("")).alias("text"))

        return F.transform(record[self.at], turn)


@dataclass(frozen=True)
class Fields:
    """Each turn is a field of its own, given as (role, field) in the order of the turns; those in ``extra`` may be missing."""

    name: str
    parts: tuple[tuple[str, str], ...]
    extra: tuple[str, ...] = ()

    def required(self) -> list[str]:
        return [f for _, f in self.parts if f not in self.extra]

    def optional(self) -> list[str]:
        return list(self.extra)

    def turns(self, record: Column) -> Column:
        own = [F.when(record[f].isNotNull(), F.struct(F.lit(role).alias("role"), record[f].alias("text"))) for role, f in self.parts]
        return F.array_compact(F.array(*own))


_SPEAKERS = {"human": "user", "gpt": "assistant"}
LAYOUTS = (
    Messages("messages", "messages", "role", "content"),
    Messages("messages by speaker", "messages", "from", "value", _SPEAKERS),
    Messages("conversations", "conversations", "from", "value", _SPEAKERS),
    Messages("conversations by role", "conversations", "role", "content"),
    Fields("prompt", (("system", "system"), ("user", "prompt"), ("assistant", "completion")), ("system",)),
    Fields("prompt and response", (("system", "system"), ("user", "prompt"), ("assistant", "response")), ("system",)),
    Fields("instruction", (("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")), ("system", "input")),
    Fields("question", (("user", "question"), ("assistant", "answer"))),
)


def _fingerprint(paths: list[str]) -> str:
    return md5(",".join(sorted(paths)).encode()).hexdigest()


def fingerprints(layout: Messages | Fields) -> list[str]:
    """The fingerprints of all records that ``layout`` describes."""
    some = layout.optional()
    return [_fingerprint([*layout.required(), *more]) for more in chain.from_iterable(combinations(some, k) for k in range(len(some) + 1))]


def _record_type(layouts: tuple[Messages | Fields, ...]) -> str:
    lists: dict[str, set[str]] = {}
    for x in layouts:
        for path in x.required() + x.optional():
            at, _, inner = path.partition("[].")
            lists.setdefault(at, set()).update({inner} - {""})
    kinds = {at: f"array<struct<{','.join(f'`{f}`:string' for f in sorted(own))}>>" if own else "string" for at, own in lists.items()}
    return f"struct<{','.join(f'`{at}`:{kind}' for at, kind in sorted(kinds.items()))}>"


def _record_fingerprint(record: Column, layouts: tuple[Messages | Fields, ...]) -> Column:
    def present(path: str) -> Column:
        at, _, inner = path.partition("[].")
        there = F.exists(record[at], lambda m: m[inner].isNotNull()) if inner else record[at].isNotNull()
        return F.when(there, F.lit(path))

    paths = sorted({p for x in layouts for p in x.required() + x.optional()})
    return F.md5(F.array_join(F.array(*map(present, paths)), ","))


def escaped(text: Column) -> Column:
    """``text`` with a backslash after the first character of control strings; those that have some get one more."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def canonical_turns(records: DataFrame, id_col: str = "id", record_col: str = "record", layouts: tuple[Messages | Fields, ...] = LAYOUTS) -> DataFrame:
    """Turns of JSON records in any of the ``layouts``.

    Returns one row per input row: ``id_col``, ``layout`` (its name) and ``turns``,
    an array of ``role`` and ``text``. Fields that no layout uses are ignored, and
    a field that is null counts as missing. Records of unknown layout, broken JSON and
    null have a null layout and no turns.
    """
    parsed = records.select(F.col(id_col).alias("id"), F.from_json(record_col, _record_type(layouts), {"maxStringLen": str((1 << 31) - 1)}).alias("record"))
    marked = parsed.withColumn("fingerprint", _record_fingerprint(F.col("record"), layouts))
    name, turns = F.lit(None).cast("string"), F.array().cast(_TURNS)
    for x in reversed(layouts):
        own = F.col("fingerprint").isin(fingerprints(x))
        name, turns = F.when(own, x.name).otherwise(name), F.when(own, x.turns(F.col("record"))).otherwise(turns)
    return marked.select(F.col("id").alias(id_col), name.alias("layout"), turns.alias("turns"))


def format_chats(records: DataFrame, id_col: str = "id", record_col: str = "record", layouts: tuple[Messages | Fields, ...] = LAYOUTS) -> DataFrame:
    """Conversation records as text for training, with a mask.

    Each turn is written as START, role, MIDDLE, text and END. Control strings within
    roles and texts are escaped, which ``read_turns`` reverts.

    Returns one row per input row: ``id_col``, ``layout``, ``formatted`` and ``mask``,
    which has an entry for each turn: ``chars``, its length in ``formatted``; ``skip``, the
    characters before its text; and ``learn``, how many from there on are to be
    learned (0 but for the assistant's turns). Records that ``canonical_turns`` finds no
    layout for give an empty text and mask. Other columns are ignored.
    """
    marks = len(START + MIDDLE)

    def written(t: Column) -> Column:
        return F.struct(escaped(t.role).alias("role"), escaped(t.text).alias("text"), (t.role == LEARNED).alias("learned"))

    def entry(t: Column) -> Column:
        skip, chars = F.length(t.role) + marks, F.length(t.text)
        return F.struct((skip + chars + len(END)).alias("chars"), skip.alias("skip"), F.when(t.learned, chars).otherwise(0).alias("learn"))

    def joined(turns: Column) -> Column:
        text = F.array_join(F.transform(turns, lambda t: F.concat(F.lit(START), t.role, F.lit(MIDDLE), t.text, F.lit(END))), "")
        return F.struct(text.alias("formatted"), F.transform(turns, entry).alias("mask"))

    turns = canonical_turns(records, id_col, record_col, layouts)
    return turns.select(id_col, "layout", let(F.transform("turns", written), joined).alias("chat")).select(id_col, "layout", "chat.*")


def _parts(formatted: Column) -> Column:
    """The turns of a formatted text, without their END."""
    return let(F.split(formatted, END.replace("|", r"\|"), -1), lambda parts: F.slice(parts, F.lit(1), F.size(parts) - 1))


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text was made from, as an array of ``role`` and ``text``."""

    def turn(part: Column) -> Column:
        role = F.substring(F.substring_index(part, MIDDLE, 1), len(START) + 1, (1 << 31) - 1)
        return F.struct(unescaped(role).alias("role"), unescaped(F.substring_index(part, MIDDLE, -1)).alias("text"))

    return F.transform(_parts(formatted), turn)


def read_learned(formatted: Column, mask: Column) -> Column:
    """The text under the mask, one entry for each turn."""
    return F.zip_with(_parts(formatted), mask, lambda part, m: unescaped(F.substring(part, m.skip + 1, m.learn)))
