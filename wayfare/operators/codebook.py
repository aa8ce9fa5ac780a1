"""Code lists cut out of SAS format ("label") files.

A label file is a SAS ``proc format`` script.  Its code lists sit in
``value <name>`` blocks, except the visa list, which lives inside a
``/* ... */`` comment.  Lists are told apart by their section, never by
their whitespace, so re-indented or re-saved files parse the same.

The whole pipeline is one Spark job: each file is one row of
``label_files``; ``posexplode`` numbers its lines; a window per file
carries the latest section opener down to the lines below it; regular
expressions pick out the entries.  Many files parse in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions import trim_blanks

# A line opening a ``value`` block: first word "value" (any case), then the name.
VALUE_OPENER = r"^\s*(?i:value)\s+(\S+)"
# A line opening a comment section: "/*", then the section's name.
COMMENT_OPENER = r"^\s*/\*\s*(\S+)"
# An entry of a value block: code (digits or quoted), "=", quoted label, optional ";".
VALUE_ENTRY = r"^\s*([0-9]+|'[^']*')[ \t]*=[ \t]*'((?:[^']|'')*)'\s*(?:;\s*)?$"
# An entry inside a comment section: code, "=", the rest of the line as label.
COMMENT_ENTRY = r"^\s*([0-9]+|'[^']*')[ \t]*=[ \t]*(.*?)\s*(?:;\s*)?$"


def label_lines(label_files: DataFrame) -> DataFrame:
    """One row per line of each label file: ``file_name, line_no, value``.

    Lines end at LF; a CR just before the LF (or at the very end of the file)
    is dropped, other characters are kept.  A final line break does not open
    an extra empty line.
    """
    parts = label_files.select(
        "file_name",
        F.split(F.regexp_replace("content", r"\r\z", ""), "\n", -1).alias("parts"),
    )
    exploded = parts.select(
        "file_name",
        F.size("parts").alias("n"),
        F.posexplode("parts").alias("pos", "piece"),
    )
    return exploded.where(~((F.col("pos") == F.col("n") - 1) & (F.col("piece") == ""))).select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("piece", r"\r\z", "").alias("value"),
    )


def code_entries(label_files: DataFrame) -> DataFrame:
    """Entries of every section of every file, with their line numbers.

    Columns: ``file_name, section, kind ('value' or 'comment'), line_no, code, label``.
    """
    lines = label_lines(label_files)
    v = F.col("value")
    value_name = F.regexp_extract(v, VALUE_OPENER, 1)
    comment_name = F.regexp_extract(v, COMMENT_OPENER, 1)
    opener = F.when(value_name != "", F.struct(F.lit("value").alias("kind"), value_name.alias("name"))).when(
        comment_name != "", F.struct(F.lit("comment").alias("kind"), comment_name.alias("name"))
    )
    by_file = (
        Window.partitionBy("file_name")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sectioned = lines.withColumn("sec", F.last(opener, ignorenulls=True).over(by_file))
    is_value = F.col("sec.kind") == "value"
    pattern_ok = F.when(is_value, v.rlike(VALUE_ENTRY)).otherwise(v.rlike(COMMENT_ENTRY))
    raw_code = F.when(is_value, F.regexp_extract(v, VALUE_ENTRY, 1)).otherwise(
        F.regexp_extract(v, COMMENT_ENTRY, 1)
    )
    raw_label = F.when(is_value, F.regexp_extract(v, VALUE_ENTRY, 2)).otherwise(
        F.regexp_extract(v, COMMENT_ENTRY, 2)
    )
    return sectioned.where(F.col("sec").isNotNull() & pattern_ok).select(
        "file_name",
        F.col("sec.name").alias("section"),
        F.col("sec.kind").alias("kind"),
        "line_no",
        F.regexp_replace(raw_code, r"^'|'$", "").alias("code"),
        trim_blanks(F.replace(raw_label, F.lit("''"), F.lit("'"))).alias("label"),
    )


def extract_code_entries(label_files: DataFrame) -> DataFrame:
    """One row per distinct ``(file_name, section, code, label)`` over all files."""
    return code_entries(label_files).select("file_name", "section", "code", "label").distinct()


@dataclass(frozen=True)
class CodeList:
    """One of the five code lists: where it lives and how its codes are typed."""

    name: str
    table: str
    label_col: str
    code_type: str  # "int" or "string"
    section: str | None = None  # value block name, compared case-insensitively
    comment_contains: str | None = None  # comment section whose name contains this

    def matches(self) -> Column:
        if self.section is not None:
            return (F.col("kind") == "value") & (F.lower("section") == self.section.lower())
        return (F.col("kind") == "comment") & F.upper("section").contains(self.comment_contains.upper())

    def typed_code(self, c: Column) -> Column:
        return c.cast("int") if self.code_type == "int" else c


# The five lists of the label file, the warehouse table each feeds, and the
# name of the label column there.
CODE_LISTS: dict[str, CodeList] = {
    "country": CodeList("country", "i94country", "country", "int", section="i94cntyl"),
    "port": CodeList("port", "i94port", "port", "string", section="$i94prtl"),
    "mode": CodeList("mode", "i94mode", "mode", "int", section="i94model"),
    "state": CodeList("state", "i94address", "state", "string", section="i94addrl"),
    "visa": CodeList("visa", "i94visa", "type", "int", comment_contains="VISA"),
}


def select_label_file(label_files: DataFrame, file_name: str | None = None) -> DataFrame:
    """The named label file, or by default the base file (smallest ``file_name``)."""
    if file_name is not None:
        return label_files.where(F.col("file_name") == file_name)
    first = label_files.agg(F.min("file_name").alias("file_name"))
    return label_files.join(first, "file_name", "left_semi")


def list_entries(entries: DataFrame, spec: CodeList) -> DataFrame:
    """Entries of one list, latest line per (file, code): ``file_name, code, label, line_no``."""
    return (
        entries.where(spec.matches())
        .withColumn("code", spec.typed_code(F.col("code")))
        .groupBy("file_name", "code")
        .agg(
            F.max_by("label", "line_no").alias("label"),
            F.max("line_no").alias("line_no"),
        )
    )


def code_table(label_files: DataFrame, name: str, file_name: str | None = None, selected: bool = False) -> DataFrame:
    """A typed code table ``(code, <label>)`` of one file; the later line wins per code.

    ``selected`` says ``label_files`` already holds just the wanted file.
    """
    spec = CODE_LISTS[name]
    entries = code_entries(label_files if selected else select_label_file(label_files, file_name))
    return list_entries(entries, spec).select("code", F.col("label").alias(spec.label_col))


def country_codes(label_files: DataFrame, file_name: str | None = None) -> DataFrame:
    return code_table(label_files, "country", file_name)


def port_codes(label_files: DataFrame, file_name: str | None = None) -> DataFrame:
    return code_table(label_files, "port", file_name)


def mode_codes(label_files: DataFrame, file_name: str | None = None) -> DataFrame:
    return code_table(label_files, "mode", file_name)


def state_codes(label_files: DataFrame, file_name: str | None = None) -> DataFrame:
    return code_table(label_files, "state", file_name)


def visa_codes(label_files: DataFrame, file_name: str | None = None) -> DataFrame:
    return code_table(label_files, "visa", file_name)


def _list_text_code(spec: CodeList) -> Column:
    """Codes as text: integer lists as plain digits, text lists as quoted."""
    if spec.code_type == "int":
        return F.col("code").cast("int").cast("string")
    return F.col("code")


def all_lists(label_files: DataFrame) -> DataFrame:
    """Latest entry per (file, list, code) for all five lists: ``file_name, list, code, label, line_no``."""
    entries = code_entries(label_files)
    list_name = None
    for spec in CODE_LISTS.values():
        list_name = (F.when(spec.matches(), F.lit(spec.name)) if list_name is None
                     else list_name.when(spec.matches(), F.lit(spec.name)))
    tagged = entries.withColumn("list", list_name).where(F.col("list").isNotNull())
    text_code = F.col("code")
    for spec in CODE_LISTS.values():
        if spec.code_type == "int":
            text_code = F.when(F.col("list") == spec.name, F.col("code").cast("int").cast("string")).otherwise(
                text_code
            )
    return (
        tagged.withColumn("code", text_code)
        .groupBy("file_name", "list", "code")
        .agg(F.max_by("label", "line_no").alias("label"), F.max("line_no").alias("line_no"))
    )


def merged_code_lists(label_files: DataFrame) -> DataFrame:
    """Apply all label files in ascending name order: later files relabel and add codes.

    Columns: ``list, code, label, file_name`` (the file whose entry holds).
    """
    per_file = all_lists(label_files)
    return per_file.groupBy("list", "code").agg(
        F.max_by(F.struct("label", "file_name"), F.struct("file_name", "line_no")).alias("w")
    ).select("list", "code", F.col("w.label").alias("label"), F.col("w.file_name").alias("file_name"))


def label_file_diff(label_files: DataFrame, old_file: str | None = None, new_file: str | None = None) -> DataFrame:
    """What ``new_file`` changes against ``old_file`` per list and code.

    Defaults: the smallest file name is old, the next one new.  Status is
    ``added`` (code absent from the old file), ``changed`` or ``same``.
    """
    names = label_files.select("file_name")
    if old_file is None:
        old_sel = names.agg(F.min("file_name").alias("file_name"))
    else:
        old_sel = names.where(F.col("file_name") == old_file)
    if new_file is None:
        first = names.agg(F.min("file_name").alias("file_name"))
        new_sel = names.join(first, "file_name", "left_anti").agg(F.min("file_name").alias("file_name"))
    else:
        new_sel = names.where(F.col("file_name") == new_file)
    lists = all_lists(label_files)
    old = lists.join(old_sel, "file_name", "left_semi").select(
        "list", "code", trim_blanks("label").alias("old_label")
    )
    new = lists.join(new_sel, "file_name", "left_semi").select(
        "list", "code", trim_blanks("label").alias("new_label")
    )
    out = new.join(old, ["list", "code"], "left")
    status = (
        F.when(F.col("old_label").isNull(), "added")
        .when(F.col("old_label") != F.col("new_label"), "changed")
        .otherwise("same")
    )
    return out.select("list", "code", "old_label", "new_label", status.alias("status"))
