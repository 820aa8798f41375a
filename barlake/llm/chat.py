"""Chat formatting: records in many layouts to one training format.

A record is a VARIANT value, from JSON text (``parse_json``) or from columns
(``to_variant_object``).  The nested paths of its fields, those that some layout
uses, are sorted and hashed; the hash selects the layout, which says declaratively
where the turns are.  Each turn becomes ``<|im_start|>role``, a line break, the text
and ``<|im_end|>`` with a line break.  Control strings of this and of other common
formats inside a text get a backslash after their first character, which
``unescaped`` takes out again; roles are URL-encoded.

A conversation's rows are joined by conv_id in the order of ``turn``, then of role
and text, so repeated rows repeat their turns.  A row without conv_id is a
conversation of its own.  A null text or role counts as empty.  A record in an
unknown layout, or null, adds no turns, but its conversation keeps its row.  An
empty table gives an empty result, and extra columns are not read.  A conversation
is one value, so its size is bounded by what a row can hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each layout lists its turns in order as (role, path of the text).  A role that
#: starts with ``$`` is the path where the record names it.
LAYOUTS = (
    (("$role", "text"),),
    (("$messages[].role", "messages[].content"),),
    (("system", "system"), ("$messages[].role", "messages[].content")),
    (("$conversations[].from", "conversations[].value"),),
    (("system", "system"), ("$conversations[].from", "conversations[].value")),
    (("user", "instruction"), ("assistant", "output")),
    (("user", "instruction"), ("user", "input"), ("assistant", "output")),
    (("system", "system"), ("user", "instruction"), ("assistant", "output")),
    (("user", "prompt"), ("assistant", "response")),
    (("user", "prompt"), ("assistant", "completion")),
    (("system", "system"), ("user", "prompt"), ("assistant", "response")),
    (("user", "question"), ("assistant", "answer")),
)
#: Names that ``from`` fields use for the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
TURNS = "array<struct<role: string, text: string>>"
START, END = "<|im_start|>", "<|im_end|>\n"
#: Control strings without their first character, ``<`` or ``[``.
CONTROL = r"(\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"


def _paths(layout) -> list[str]:
    return sorted({path.removeprefix("$") for role, text in layout for path in (role, text) if path is text or path[0] == "$"})


KNOWN = sorted({path for layout in LAYOUTS for path in _paths(layout)})


def field_paths(record: Column) -> Column:
    """Nested field paths of a VARIANT value, such as ``messages[].role``."""
    marks = F.regexp_extract_all(F.schema_of_variant(record), F.lit(r"(`(?:[^`]|``)*`: |[^,<>:` ]+: |ARRAY<|OBJECT<|>)"), F.lit(1))
    top = lambda s: F.coalesce(F.element_at(s["open"], -1), F.lit(""))
    state = lambda opened, here, paths: F.struct(opened.alias("open"), here.alias("here"), paths.alias("paths"))

    def step(s, mark):
        listed = F.concat(s["here"], F.lit("[]"))
        named = F.concat(F.when(top(s) == "", "").otherwise(F.concat(top(s), F.lit("."))), F.regexp_replace(mark, "^`|`?: $", ""))
        return (F.when(mark == "ARRAY<", state(F.array_append(s["open"], listed), listed, s["paths"]))
                .when(mark == "OBJECT<", state(F.array_append(s["open"], s["here"]), s["here"], s["paths"]))
                .when(mark == ">", state(F.slice(s["open"], 1, F.size(s["open"]) - 1), s["here"], s["paths"]))
                .otherwise(state(s["open"], named, F.array_append(s["paths"], named))))

    none = F.array().cast("array<string>")
    return F.aggregate(marks, state(none, F.lit(""), none), step, lambda s: s["paths"])


def fingerprint(record: Column) -> Column:
    """Hash of the field paths that some layout uses."""
    known = F.array(*[F.lit(path) for path in KNOWN])
    return F.xxhash64(F.array_join(F.array_intersect(known, field_paths(record)), " "))


def _turns(record: Column, role: str, text: str) -> Column:
    """The turns that one entry of a layout finds in a record."""
    get = lambda path, kind="string": F.try_variant_get(record, f"$.{path}", kind)
    if "[]." in text:
        listed, field = text.split("[].")
        names = role.split("[].")[1]
        turns = get(listed, f"array<struct<`{names}`: string, `{field}`: string>>")
        roles = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
        named = lambda t: F.coalesce(roles[t[names]], t[names]) if names == "from" else t[names]
        return F.transform(turns, lambda t: F.struct(named(t).alias("role"), t[field].alias("text")))
    if role.startswith("$"):
        return F.array(F.struct(get(role[1:]).alias("role"), get(text).alias("text")))
    return F.filter(F.array(F.struct(F.lit(role).alias("role"), get(text).alias("text"))), lambda t: t["text"] != "")


def canonical_turns(records: DataFrame) -> DataFrame:
    """(conv_id, turn, turns) per row of ``records`` (conv_id, turn, record);
    ``turns`` is null where no layout fits."""
    marked = records.select("conv_id", "turn", "record", fingerprint(F.col("record")).alias("layout"))
    turns = F.lit(None).cast(TURNS)
    for layout in reversed(LAYOUTS):
        found = F.concat(*[_turns(F.col("record"), *entry) for entry in layout]).cast(TURNS)
        turns = F.when(F.col("layout") == F.xxhash64(F.lit(" ".join(_paths(layout)))), found).otherwise(turns)
    return marked.select("conv_id", "turn", turns.alias("turns"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def formatted(records: DataFrame) -> DataFrame:
    """(conv_id, segments) per conversation.  The segments' texts, joined, are the
    training text; ``loss`` marks what a model should learn to write: the
    assistant's texts."""
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    whole = canonical_turns(records).groupBy("conv_id", alone.alias("alone")).agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("turn", F.coalesce("turns", F.array().cast(TURNS)).alias("turns")))),
                              lambda r: r["turns"])).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))

    def segments(turn):
        role = F.coalesce(turn["role"], F.lit(""))
        return F.array(segment(F.concat(F.lit(START), F.url_encode(role), F.lit("\n")), F.lit(False)),
                       segment(escaped(F.coalesce(turn["text"], F.lit(""))), role == "assistant"),
                       segment(F.lit(END), F.lit(False)))

    return whole.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def read_back(text: Column) -> Column:
    """The turns of a formatted text."""
    parts = F.filter(F.split(text, r"<\|im_end\|>\n", -1), lambda p: p != "")
    head = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(parts, lambda p: F.struct(
        F.url_decode(F.replace(head(p), F.lit(START), F.lit(""))).alias("role"),
        unescaped(F.substr(p, F.length(head(p)) + 2)).alias("text")))


def conversation_rows(conversations: DataFrame) -> DataFrame:
    """Records of a table with one turn per row (conv_id, turn, role, text)."""
    return conversations.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What formatting keeps of each conversation, read back from the output:
    turns, texts to learn, and sizes."""
    done = formatted(conversation_rows(conversations)).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("whole"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "").alias("learned"))
    turns = done.select("conv_id", "whole", "learned", read_back(F.col("whole")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"))
