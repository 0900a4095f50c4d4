"""Conversations from messages that quote each other.

Mail and forum archives often keep no record of who answered whom, but replies
quote what they answer, marked with ``>``. The quoted passages are looked up
among the passages that other messages wrote themselves; this gives each
reply its parent, and following parents upwards gives its conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.tables import saved

_MARKS = r"^(?:[ \t]?>)+"


def with_passages(messages: DataFrame) -> DataFrame:
    """Adds ``own_text``, the text without quotes, and ``passages``: (level, key, check, size, run, total)
    for every run of lines quoted equally deep, level 0 being the message's own, and
    for each paragraph and line of it, so that a part of a message is found as well.

    The two hashes are of the passage in lower case with single spaces, so that
    wrapped lines and case do not matter. Blank passages are left out. ``run`` and
    ``total`` are the first line and the size of the run.
    """

    def run(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size("bodies"))
        return F.struct(start.alias("start"), F.get("levels", start).alias("level"), F.array_join(F.slice("plain", start + 1, end - start), "\n").alias("text"))

    def parts(run: Column) -> Column:
        joined = lambda text: F.trim(F.regexp_replace(text, "\n+", " "))
        texts = F.array_distinct(F.concat(
            F.array(joined(run["text"])), F.transform(F.split(run["text"], "\n\n+"), joined), F.split(run["text"], "\n")))
        return F.transform(F.filter(texts, lambda t: t != ""), lambda t: F.struct(
            run["level"].alias("level"), F.xxhash64(t).alias("key"), F.xxhash64(F.lit(1), t).alias("check"), F.length(t).alias("size"),
            run["start"].alias("run"), F.length(run["text"]).alias("total")))

    own = F.transform(F.filter("bodies", lambda b, i: F.get("levels", i) == 0), lambda b: b)
    return (
        messages.withColumn("lines", F.split(F.coalesce("text", F.lit("")), "\n"))
        .withColumn("levels", F.transform("lines", lambda x: F.length(F.translate(F.regexp_extract(x, _MARKS, 0), " \t", ""))))
        .withColumn("bodies", F.transform("lines", lambda x: F.regexp_replace(x, _MARKS + " ?", "")))
        .withColumn("plain", F.transform("bodies", lambda x: F.trim(F.lower(F.regexp_replace(x, r"\s+", " ")))))
        .withColumn("starts", F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: (i == 0) | (
            F.get("levels", i) != F.get("levels", i - 1))))
        .withColumn("passages", F.flatten(F.transform(F.transform("starts", run), parts)))
        .withColumn("own_text", F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", ""))
        .drop("lines", "levels", "bodies", "plain", "starts")
    )


def _quoted_levels(passages: DataFrame) -> DataFrame:
    """(message, quoted) of every message with quotes: for each level, in order, its
    ``source``.

    The source is the message in which most of the level occurs first, written or
    quoted. It is the same for a full quote and for a part of it.
    """
    first = passages.groupBy("key", "check").agg(F.min("message").alias("first"))
    shares = passages.where("level > 0").join(first, ["key", "check"]).groupBy("message", "level", "first").agg(F.sum("size").alias("n"))
    levels = shares.groupBy("message", "level").agg(F.max(F.struct("n", "first")).alias("most"))
    return levels.groupBy("message").agg(F.sort_array(F.collect_list(F.struct(
        "level", F.xxhash64("most.first").alias("source")))).alias("quoted"))


def reply_links(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id) for every message that quotes an earlier one.

    Many messages may write the same passage, so a passage is looked up together with
    the sources of the deeper quotes below it. If several messages agree in all
    of them, the first is taken. A match with fewer of them counts only if a single message has it.
    A message that wrote less than a third of a quoted run, such as its greeting, is not its source.

    The parent is found by the least nested quote that has one; of several, it is the
    one with most deeper quotes in common, then with most text, then the latest.
    """
    message = F.struct("sent_at", "message_id").alias("message")
    levels = saved(_quoted_levels(messages.select(message, F.explode("passages").alias("p")).select("message", "p.*")))
    known = messages.select(message, "passages").join(levels, "message", "left").withColumn(
        "quoted", F.coalesce("quoted", F.array().cast(levels.schema["quoted"].dataType)))

    def chain(level: Column, depth: Column) -> Column:
        below = F.slice(F.filter("quoted", lambda q: q["level"] > level), F.lit(1), depth)
        return F.xxhash64(F.transform(below, lambda q: F.struct((q["level"] - level).alias("below"), q["source"])))

    written = known.withColumn("chains", F.transform(F.sequence(F.lit(0), F.size("quoted")), lambda d: chain(F.lit(0), d))).select(
        "message", "chains", F.explode(F.filter("passages", lambda p: p["level"] == 0)).alias("p")).select(
        "message", "p.key", "p.check", F.explode("chains").alias("chain"))
    originals = written.groupBy("key", "check", "chain").agg(
        F.min("message").alias("original"), (F.min("message") == F.max("message")).alias("single"))

    def asked(q: Column) -> Column:
        full = F.size(F.filter("quoted", lambda x: x["level"] > q["level"]))
        return F.struct(q["level"].alias("level"), F.transform(
            F.array_distinct(F.array(F.lit(0), F.least(F.lit(1), full), full)),
            lambda d: F.struct(d.alias("depth"), (d == full).alias("full"), chain(q["level"], d).alias("chain"))).alias("chains"))

    quotes = known.where(F.size("quoted") > 0).withColumn("asked", F.transform("quoted", asked)).select(
        "message", "asked", F.explode(F.filter("passages", lambda p: p["level"] > 0)).alias("p")).select(
        "message", "p.*", F.explode(F.filter("asked", lambda a: a["level"] == F.col("p.level"))).alias("a")).select(
        "message", "level", "key", "check", "size", "run", "total", F.explode("a.chains").alias("c")).select(
        "message", "level", "key", "check", "size", "run", "total", "c.*")
    found = quotes.join(originals, ["key", "check", "chain"]).where("original < message and (full or single)").groupBy(
        "message", "level", "run", "total", "depth", "original").agg(F.sum("size").alias("n")).where("3 * n >= total").groupBy(
        "message", "level", "depth", "original").agg(F.sum("n").alias("n"))
    nearest = F.max(F.struct((-F.col("level")).alias("near"), "depth", "n", "original"))
    return found.groupBy("message").agg(nearest.alias("found")).select(
        "message.message_id", F.col("found.original.message_id").alias("parent_id"))


def _threads(links: DataFrame) -> DataFrame:
    """(message_id, parent_id, root, turn) for every reply: the first message of its
    conversation and its distance. Each pass doubles the distance
    covered and leaves out the replies that have reached their first message."""
    state = saved(links.select(
        "message_id", "parent_id", F.col("parent_id").alias("root"), F.lit(1).alias("turn"), F.lit(True).alias("open")))
    while not state.where("open").isEmpty():
        above = state.select(F.col("message_id").alias("at"), F.col("root").alias("higher"), F.col("turn").alias("more"))
        moved = state.where("open").join(above, F.col("root") == F.col("at"), "left").select(
            "message_id", "parent_id", F.coalesce("higher", "root").alias("root"),
            (F.col("turn") + F.coalesce("more", F.lit(0))).alias("turn"), F.col("higher").isNotNull().alias("open"))
        state = saved(state.where("not open").union(moved))
    return state.drop("open")


def conversations(messages: DataFrame) -> DataFrame:
    """(conversation_id, turn, message_id, parent_id, role, text) of every message.

    ``messages`` has message_id, sent_at, role and text; other columns are not used.
    ``conversation_id`` is the first message, ``turn`` the number of replies from
    it to this one, so sorting by both puts every message after what it answers.
    ``text`` is free of quotes.

    A message that quotes nothing known starts a conversation. Rows that repeat a
    message_id count once, with the smallest sent_at, role and text. Each row without
    a message_id stands alone, with a null conversation_id.
    """
    columns = messages.select("message_id", "sent_at", "role", "text")
    named = columns.where("message_id is not null").groupBy("message_id").agg(
        F.min(F.struct("sent_at", "role", "text")).alias("first")).select("message_id", "first.*")
    parsed = saved(with_passages(named))
    threads = _threads(reply_links(parsed))
    linked = parsed.join(threads, "message_id", "left").select(
        F.coalesce("root", "message_id").alias("conversation_id"), F.coalesce("turn", F.lit(0)).alias("turn"),
        "message_id", "parent_id", "role", F.col("own_text").alias("text"))
    alone = with_passages(columns.where("message_id is null"))
    no_id = F.lit(None).cast(columns.schema["message_id"].dataType)
    return linked.union(alone.select(no_id, F.lit(0), no_id, no_id, "role", "own_text"))
