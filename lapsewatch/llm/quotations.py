"""Threading conversations by their quotations, in DataFrame operations alone.

Mail and forum replies repeat what they answer after `>`, once more for each level. Hashing these
passages finds the messages that they came from. The quotations can then go, and each reply can
follow the message that it answers.

Messages have the columns `conv_id`, `turn`, `role` and `text`; others are ignored. They were
written in the order of `turn`, null first, with ties broken by a hash. Repeated rows count once, a
null text is empty, and a null `conv_id` is a conversation like any other. No step gathers the texts
of a conversation, and a long conversation is never held by one task. A message of any length is
parsed whole, in some ten times its size of memory. An empty table gives no rows.
"""

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    format_string,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from lapsewatch.llm.columns import array_sum, let, text_or_empty
from lapsewatch.llm.stages import store, store_result
from lapsewatch.operators.joins import LookupTable, lookup_join
from lapsewatch.operators.ordered import (
    OrderedGroups,
    RunningAggregate,
    sum_after,
    sum_before,
)

# Up to this many messages are traced and put in order by one task, and more by many, to the same
# result.
SHORT_CONVERSATION_THRESHOLD = 256

_QUOTATION_KEYS = ["message", "level"]
# For the size of a conversation, so many passages count as one message.
_PASSAGES_PER_MESSAGE = 16
# By this factor the number of writers that were tried for a passage grows with each pass.
_GROWTH_FACTOR = 8

_QUOTE_MARKER_PATTERN = r"(?:[ \t]*+>)"
# Consecutive lines that begin with the same quote marks, or with none.
_QUOTE_BLOCK_PATTERN = (
    rf"(?dm)^({_QUOTE_MARKER_PATTERN}*+).*+(?:\n\1(?!{_QUOTE_MARKER_PATTERN}).*+)*+"
)
_CODE_FENCE = "```"
# The prompt of an interactive Python session, which looks like a quotation three levels deep.
_PROMPT, _PROMPT_LEVEL = ">>> ", 3
# A line such as "Ann wrote:" that announces a quotation.
_ATTRIBUTION_PATTERN = (
    r"(?dm)^(?=.*+(?<=:[ \t\r]{0,3})\n\s{0,8}>)"
    r".{0,200}(?:wrote|writes|escribió|a écrit|schrieb.{0,80}) ?:[ \t\r]*+\n"
)
_SENTENCE_BREAK_PATTERN = r"[.!?…](?:\s|$)|[。！？]|\n[ \t\r]*+\n"


def own_text(text: Column, with_prompts: bool = False) -> Column:
    """A message without its quoted lines, the lines that announce them, and outer white space.

    Nothing within a fenced code block is a quotation, nor, `with_prompts`, is a line after `>>> `.
    """
    quoted_line = (
        rf"(?dm)^{f'(?!{_PROMPT})' * with_prompts}{_QUOTE_MARKER_PATTERN}.*+\n?"
    )
    own = _transform_prose_and_code(
        text, lambda prose: regexp_replace(_strip_attributions(prose), quoted_line, "")
    )
    return btrim(own, lit(" \t\r\n"))


def hash_passages(text: Column) -> Column:
    """A message's passages, each with its quote `level`, its `passage` hash and its `chars`.

    Level 0 is the writer's own text. The passages are the sentences, whose hashes don't depend on
    case, punctuation or line wrapping, and the lines, to which a quotation may have been trimmed.
    However short, each counts; one without letters or digits goes by its symbols.
    """

    def of_block(block: Column, level: Column) -> Column:
        def pieces(content: Column) -> Column:
            return concat(split(content, _SENTENCE_BREAK_PATTERN), split(content, "\n"))

        def described(plain: Column) -> Column:
            fields = {
                "level": level,
                "passage": xxhash64(plain),
                "chars": length(plain),
            }
            return struct(*[value.alias(name) for name, value in fields.items()])

        unmarked = when(
            level > 0, regexp_replace(block, f"(?dm)^{_QUOTE_MARKER_PATTERN}++", "")
        )
        plain = transform(let(unmarked.otherwise(block), pieces), _normalize_passage)
        return transform(array_distinct(plain), described)

    def with_level(block: Column) -> Column:
        return let(_get_quote_level(block), lambda level: of_block(block, level))

    passages = array_distinct(flatten(transform(_blocks(text), with_level)))
    return F.filter(passages, lambda passage: passage["chars"] > 0)


def quotation_links(
    messages: DataFrame, short: int = SHORT_CONVERSATION_THRESHOLD
) -> DataFrame:
    """Who quotes whom: `message`, quote `level`, `original`, and the matching `chars`.

    Of the earlier messages of its conversation that have a passage as their own text, its original
    is the one that covers most of what is quoted at that level, the later one if two tie. Messages
    are named by structs of `conv_id`, `turn` and a `digest`.
    """
    return _link_quotations(_parse_messages(_with_message_key(messages)), short)


def build_reply_threads(
    messages: DataFrame, short: int = SHORT_CONVERSATION_THRESHOLD
) -> DataFrame:
    """Every message without its quotations, placed after the message that it answers.

    A message answers the one that it quotes most at its shallowest linked level, the later one if
    two tie. Without such a link it answers the message before it. `messages` is read once, and
    `short` changes only the plan; see `SHORT_CONVERSATION`.

    Lines after `>>> ` stay if they link to nothing and no line is quoted two levels deep.

    Returns:
        Per message: `conv_id`; its `position` from 0 in a depth-first walk of the replies, older
        ones first; its `turn` and `depth`; the `reply_to_turn`; whether that is `linked` by a
        quotation; its `role` and `text`; and `unlinked_chars`, the length of what was removed at
        levels that link to no message.
    """
    return store_result(
        messages.sparkSession,
        lambda: _build_threads(_parse_messages(_with_message_key(messages)), short),
    )


def format_transcripts(threads: DataFrame, messages_per_part: int = 64) -> DataFrame:
    """The result of `reply_threads` as chat text: `conv_id`, `part` from 0, and `text`.

    A message is a line such as `<|user|>` and then its text. Messages that were only a quotation
    are left out, and a null role is `unknown`.
    """
    rendered = format_string("<|%s|>\n%s", coalesce("role", lit("unknown")), "text")
    ordered = sort_array(collect_list(struct("position", rendered.alias("text"))))
    part = floor(col("position") / messages_per_part).alias("part")
    spoken = threads.filter(col("text") != "").groupBy("conv_id", part)
    return spoken.agg(array_join(ordered["text"], "\n").alias("text"))


def _build_threads(parsed: DataFrame, short: int) -> DataFrame:
    links = _link_quotations(parsed, short).unionByName(
        parsed.select("message"), allowMissingColumns=True
    )
    strength = when(isnotnull("original"), struct(-col("level"), "chars", "original"))
    quoting = store(
        links.groupBy("message").agg(
            F.max(strength)["original"].alias("quoted"),
            collect_set("level").alias("levels"),
        )
    )
    texts = parsed.drop("passages").repartition("message").distinct()
    placed = texts.join(quoting, "message").join(
        _assign_thread_positions(quoting.drop("levels"), short), "message"
    )

    has_prompts = isnotnull("prompted") & ~array_contains("levels", _PROMPT_LEVEL)

    def unlinked_chars(block: Column) -> Column:
        stays = has_prompts & (block["level"] == _PROMPT_LEVEL)
        is_linked = array_contains("levels", block["level"])
        return when(stays | is_linked, 0).otherwise(block["chars"])

    return placed.select(
        "message.conv_id",
        "position",
        "message.turn",
        "depth",
        col("parent.turn").alias("reply_to_turn"),
        "linked",
        "role",
        when(has_prompts, col("prompted")).otherwise(col("text")).alias("text"),
        array_sum(col("quotations"), unlinked_chars).alias("unlinked_chars"),
    )


def _transform_prose_and_code(
    text: Column,
    of_prose: Callable[[Column], Column],
    of_code: Callable[[Column], Column] = lambda code: code,
) -> Column:
    """Change the text outside and inside fenced code blocks. A fence that never closes is prose."""

    def changed(parts: Column) -> Column:
        def of_part(part: Column, i: Column) -> Column:
            is_code = (i % 2 == 1) & (i < F.size(parts) - 1)
            return when(is_code, of_code(part)).otherwise(of_prose(part))

        return array_join(transform(parts, of_part), _CODE_FENCE)

    parts = when(
        text.contains(_CODE_FENCE), split(text, f"(?dm)^{_CODE_FENCE}")
    ).otherwise(array(text))
    return let(parts, changed)


def _blocks(text: Column) -> Column:
    unmarked = _transform_prose_and_code(
        text, _strip_attributions, lambda code: replace(code, lit(">"))
    )
    return regexp_extract_all(unmarked, lit(_QUOTE_BLOCK_PATTERN), 0)


def _get_quote_level(block: Column) -> Column:
    return regexp_count(
        regexp_extract(block, f"^{_QUOTE_MARKER_PATTERN}*+", 0), lit(">")
    )


def _strip_attributions(text: Column) -> Column:
    return regexp_replace(text, _ATTRIBUTION_PATTERN, "")


def _with_message_key(messages: DataFrame) -> DataFrame:
    name = struct("conv_id", "turn", xxhash64("role", text_or_empty()).alias("digest"))
    return messages.select(name.alias("message"), "role", text_or_empty())


def _normalize_passage(text: Column) -> Column:
    """A passage's letters and digits in lower case or, without any, its symbols."""

    def or_symbols(letters: Column) -> Column:
        return when(letters != "", letters).otherwise(
            regexp_replace(text, r"(?U)\s+", "")
        )

    # Taking the spaces out first leaves the slower regular expression few matches.
    squeezed = replace(lower(text), lit(" "))
    return let(regexp_replace(squeezed, r"[^\p{L}\p{N}]+", ""), or_symbols)


def _parse_messages(named: DataFrame) -> DataFrame:
    """A stored table of each row's `message`, `role`, own `text` and hashed `passages`.

    `quotations` has each quoted block's level and length. `prompted` is the text with its prompts,
    or null if it can have none.
    """
    text = col("text")

    def measured(block: Column) -> Column:
        return struct(
            _get_quote_level(block).alias("level"), length(block).alias("chars")
        )

    may_prompt = text.contains(_PROMPT) & ~text.rlike(
        f"(?dm)^{_QUOTE_MARKER_PATTERN}{{2}}(?!{_QUOTE_MARKER_PATTERN})"
    )
    columns = {
        "text": own_text(text),
        "prompted": when(may_prompt, own_text(text, with_prompts=True)),
        "passages": hash_passages(text),
        "quotations": F.filter(
            transform(_blocks(text), measured), lambda b: b["level"] > 0
        ),
    }
    # The generator keeps a costly input from being computed again for each of these.
    return store(named.withColumn("text", explode(array(text))).withColumns(columns))


def _link_quotations(parsed: DataFrame, short: int) -> DataFrame:
    uses = _build_passage_occurrences(parsed, short)
    columns = [*_QUOTATION_KEYS, "original", "chars"]
    traced = uses.filter("level > 0 AND NOT contested").select(columns)
    if not (contested := uses.filter("contested").drop("original")).isEmpty():
        wanted = contested.select("passage").distinct()
        written = uses.filter("level = 0").selectExpr(
            "passage", "message original", "writers rank"
        )
        for decided in _resolve_quote_sources(
            contested, store(lookup_join(written, wanted, ["passage"], "semi"))
        ):
            traced = traced.union(decided.select(columns))
    return traced.groupBy(*_QUOTATION_KEYS, "original").agg(
        F.sum("chars").alias("chars")
    )


def _build_passage_occurrences(parsed: DataFrame, short: int) -> DataFrame:
    """A stored table of each passage that is written, or quoted after it was.

    It has the number of earlier `writers`, the latest as `original`, and whether its quotation is
    `contested`. A short conversation is shuffled once for all this, with its passages still packed.
    """
    keyed = parsed.select(
        struct("message.conv_id").alias("conversation"), "message", "passages"
    )
    size = F.sum(1 + F.size("passages") / _PASSAGES_PER_MESSAGE)
    long = _find_long_conversations(keyed, size, short)

    group = ["conversation", "passage"]
    order = ["message", "rise"]
    is_own = col("level") == 0
    latest = _running_max(when(is_own, col("message")))
    writers = sum_before(is_own.cast("int"))

    def unpacked(messages: DataFrame) -> DataFrame:
        each = messages.distinct().select("conversation", "message", inline("passages"))
        # A message's quotations come before its own text, so that it can't quote itself.
        return each.withColumn("rise", -col("level"))

    def judged(uses: DataFrame) -> DataFrame:
        quotation = Window.partitionBy("conversation", *_QUOTATION_KEYS)
        # Nobody can beat the latest writers if they are the only ones, or all the same message.
        several = F.min("original").over(quotation) != F.max("original").over(quotation)
        is_contested = ~is_own & several & (F.max("writers").over(quotation) > 1)
        return uses.filter(is_own | (col("writers") > 0)).select(
            *_QUOTATION_KEYS,
            xxhash64(*group).alias("passage"),
            "chars",
            "original",
            "writers",
            is_contested.alias("contested"),
        )

    near = unpacked(
        long.join_to(keyed, "anti").repartition("conversation")
    ).withColumns(
        {
            "original": latest.over(latest.value, group, order),
            "writers": zeroifnull(writers.over(writers.value, group, order)),
        }
    )
    if long.rows.isEmpty():
        return store(judged(near))
    far = OrderedGroups.of(unpacked(long.join_to(keyed, "semi")), group, order)
    far = far.with_running(original=latest, writers=writers).rows()
    return store(judged(near).union(judged(far)))


def _find_long_conversations(rows: DataFrame, size: Column, short: int) -> LookupTable:
    sizes = rows.groupBy("conversation").agg(size.alias("size"))
    return LookupTable(sizes.filter(col("size") > short).drop("size"), ["conversation"])


def _resolve_quote_sources(
    quoted: DataFrame, written: DataFrame
) -> Iterator[DataFrame]:
    """The `quoted` passages, each with the `original` that covers most of its quotation.

    Writers are tried from the latest backwards. An untried one can have only the passages whose
    writers aren't used up, so a quotation is decided as soon as those can't win any more. A
    signature under every message therefore doesn't bring all of them into the contest.
    """
    tried = 0
    quotation = Window.partitionBy(*_QUOTATION_KEYS)
    passage = [*_QUOTATION_KEYS, "passage", "chars", "writers"]
    by_rank = LookupTable(written, ["passage", "rank"], stored=True)
    by_writer = LookupTable(written, ["passage", "original"], stored=True)
    while not (quoted := quoted.select(passage)).isEmpty():
        tried = _GROWTH_FACTOR * max(tried, 1)
        untried = greatest(col("writers") - tried, lit(0))
        ranks = quoted.withColumn(
            "rank", explode(sequence(untried, col("writers") - 1))
        )
        rivals = (
            by_rank.join_to(ranks, "inner")
            .select(*_QUOTATION_KEYS, "original")
            .distinct()
        )
        matches = by_writer.join_to(rivals.join(quoted, _QUOTATION_KEYS), "inner")
        cover = F.sum("chars").over(Window.partitionBy(*_QUOTATION_KEYS, "original"))
        leaders = (
            matches.withColumn("cover", cover)
            .groupBy(passage)
            .agg(
                F.max(struct("cover", "original")).alias("best"),
                F.max(when(col("rank") == untried, col("original"))).alias("earliest"),
            )
        )
        limit = struct(
            F.sum(when(untried > 0, col("chars"))).over(quotation).alias("cover"),
            F.min(when(untried > 0, col("earliest"))).over(quotation).alias("original"),
        )
        judged = leaders.withColumn("beatable", (untried > 0) & (col("best") < limit))
        judged = store(
            judged.withColumn("undecided", F.max("beatable").over(quotation))
        )
        yield judged.filter("NOT undecided").withColumn(
            "original", col("best.original")
        )
        quoted = judged.filter("undecided")


def _assign_thread_positions(quoting: DataFrame, short: int) -> DataFrame:
    """From each `message` and the one it `quoted`: its `parent`, `linked`, `position`, `depth`."""
    keyed = quoting.withColumn("conversation", struct("message.conv_id"))
    long = _find_long_conversations(keyed, count("*"), short)
    places = _assign_positions_by_paths(long.join_to(keyed, "anti"))
    if long.rows.isEmpty():
        return places
    return places.unionByName(
        _assign_positions_by_doubling(long.join_to(keyed, "semi"))
    )


def _assign_positions_by_paths(quoting: DataFrame) -> DataFrame:
    """Sorting the paths from a conversation's first message to each other walks it depth first."""

    def places(listed: Column, messages: Column) -> Column:
        def with_path(paths: Column, quoted: Column) -> Column:
            parent = coalesce(array_position(messages, quoted), F.size(paths)) - 1
            above = coalesce(get(paths, parent.cast("int")), array())
            return concat(paths, array(concat(above, array(F.size(paths)))))

        def place(path: Column, position: Column) -> Column:
            own = listed[element_at(path, -1)]
            return struct(
                own["message"].alias("message"),
                get(messages, try_element_at(path, lit(-2))).alias("parent"),
                own["quoted"].isNotNull().alias("linked"),
                position.cast("bigint").alias("position"),
                (F.size(path) - 1).cast("bigint").alias("depth"),
            )

        paths = aggregate(
            listed["quoted"], array().cast("array<array<int>>"), with_path
        )
        return transform(sort_array(paths), place)

    in_order = sort_array(collect_list(struct("message", "quoted"))).alias("listed")
    placed = let(
        col("listed.message"), lambda messages: places(col("listed"), messages)
    )
    return quoting.groupBy("conversation").agg(in_order).select(inline(placed))


def _assign_positions_by_doubling(quoting: DataFrame) -> DataFrame:
    one = lit(1)
    in_order = OrderedGroups.of(quoting, ["conversation"], ["message"]).with_running(
        previous=_running_max("message"), earlier=sum_before(one), later=sum_after(one)
    )
    replies = in_order.rows().selectExpr(
        "message",
        "coalesce(quoted, previous) AS parent",
        "quoted IS NOT NULL AS linked",
        "earlier + 1 + later AS size",
    )
    return _with_position_and_depth(store(replies)).drop("size")


def _running_max(message: Column | str) -> RunningAggregate:
    return RunningAggregate(message, F.max, greatest)


def _with_position_and_depth(replies: DataFrame) -> DataFrame:
    """Add each message's `position` and `depth` in its tree of `size` messages.

    A walk around a tree enters and leaves every message, and each visit has one predecessor.
    Pointer doubling sums along that list. A conversation takes part in a number of passes that is
    logarithmic in its size, and the join keys are unique however many replies a message has.
    """
    walk = store(_build_euler_tour(replies))
    finished = []
    reach = 1
    while True:
        is_done = 2 * col("size") <= reach
        finished.append(walk.filter(is_done))
        if (walk := walk.filter(~is_done)).isEmpty():
            break
        own = walk.filter("before IS NOT NULL").alias("own")
        doubled = own.join(
            walk.alias("far"), expr("own.before = far.visit")
        ).selectExpr(
            "own.size",
            "own.visit",
            "far.before",
            "own.entered + far.entered",
            "own.descended + far.descended",
        )
        walk = store(walk.filter("before IS NULL").union(doubled))
        reach = 2 * reach
    entries = reduce(DataFrame.union, finished).filter("NOT visit.leaving")
    places = entries.selectExpr(
        "visit.message", "entered - 1 position", "descended - 1 depth"
    )
    return replies.join(places, "message")


def _build_euler_tour(replies: DataFrame) -> DataFrame:
    """Each `visit`, the one `before` it, and by how much it changes the position and the depth."""

    def visit(message: str, leaving: bool) -> Column:
        both = struct(col(message).alias("message"), lit(leaving).alias("leaving"))
        return when(col(message).isNotNull(), both)

    def step(leaving: bool, before: Column) -> Column:
        return struct(
            visit("message", leaving).alias("visit"),
            before.alias("before"),
            lit(0 if leaving else 1).cast("bigint").alias("entered"),
            lit(-1 if leaving else 1).cast("bigint").alias("descended"),
        )

    elder = _running_max(when(col("parent").isNotNull(), col("message")))
    siblings = OrderedGroups.of(replies, ["parent"], ["message"]).with_running(
        elder=elder
    )
    youngest = replies.groupBy("parent").agg(F.max("message")).toDF("message", "child")
    entering = step(False, coalesce(visit("elder", True), visit("parent", False)))
    leaving = step(True, coalesce(visit("child", True), visit("message", False)))
    family = siblings.rows().join(youngest, "message", "left")
    return family.select("size", inline(array(entering, leaving)))
