"""Batch evaluation of the reporting assistant: replay each logged question and grade the reply.

Questions are parsed with joins and keyword matching, without a grammar or generated SQL. Keywords
tolerate one transposition of adjacent letters; advertisers, channels and numbers do not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_date
from skyledger.functions.exact import safe_divide
from skyledger.functions.parsing import words
from skyledger.operators.questions import (
    ANSWER_COLUMNS,
    answer_as_of,
    known_totals,
    filter_scoped_questions,
    with_top_campaigns_as_of,
)
from skyledger.operators.salting import salted_join
from skyledger.storage.scratch import materialize

# Intents in priority order: a question gets the first intent with a matching phrase.
INTENT_PHRASES = {
    "advice": ("should", "recommend", "advise"),
    "explanation": ("why",),
    "other_medium": ("radio", "television", "tv", "billboard", "billboards"),
    "comparison": ("compare", "versus"),
    "top_campaigns": ("biggest campaigns", "largest campaigns", "top campaigns"),
    "cost_per_conversion": ("cost per",),
    "conversions": ("conversion", "conversions"),
    "spend": ("spend", "spent", "budget"),
    "overview": ("doing", "total", "totals", "performing", "performance"),
}

# The assistant only reports metrics for connected channels. It gives no explanations or advice.
OUT_OF_SCOPE = ("advice", "explanation", "other_medium")

CHANNELS = ("search", "social")
_ALL_CHANNELS_KEYWORDS = ("overall", "across", "channels")
_SCOPE_COLUMNS = ["advertiser", "channel", "start_date", "end_date"]


def _typo_tolerant_pattern(*phrases: str) -> str:
    """Return a regex matching any phrase exactly or with two adjacent characters transposed."""
    transpositions = [
        phrase[:i] + phrase[i + 1] + phrase[i] + phrase[i + 2 :]
        for phrase in phrases
        for i in range(len(phrase) - 1)
    ]
    return f"(?:{'|'.join([*phrases, *transpositions])})"


def _join_and_pad(tokens: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))


def _match_advertisers(questions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the longest matching advertiser name for each question, excluding ties.

    Candidate n-grams from the question are equi-joined to the tokenised names, so names that
    share a common word do not produce extra matches.
    """
    names_df = (
        accounts.select("advertiser")
        .distinct()
        .withColumn("phrase", words(F.col("advertiser")))
        .filter(F.array_size("phrase") > 0)
    )
    first_tokens_df = names_df.select(
        F.get("phrase", 0).alias("word"), F.array_size("phrase").alias("length")
    ).distinct()
    tokens_df = questions.select(
        "question_id", F.posexplode("words").alias("offset", "word")
    )
    spans_df = (
        salted_join(tokens_df, first_tokens_df, ["word"], spread_by="question_id")
        .groupBy("question_id")
        .agg(F.collect_list(F.struct("offset", "length")).alias("places"))
    )
    ngrams = F.transform(
        "places", lambda span: F.slice("words", span["offset"] + 1, span["length"])
    )
    token_count = F.array_size("phrase")
    # Avoid a broadcast join: tokenised questions are far larger than their source files.
    return (
        questions.join(spans_df.hint("merge"), "question_id")
        .select("question_id", F.explode(ngrams).alias("phrase"))
        .join(names_df, "phrase")
        .groupBy("question_id")
        .agg(
            F.max(F.struct(token_count, "advertiser", "phrase")).alias("best"),
            F.min(F.struct(-token_count, "advertiser"))["advertiser"].alias("rival"),
        )
        .filter(F.col("best.advertiser") == F.col("rival"))
        .select("question_id", "best.advertiser", "best.phrase")
    )


def parse_questions(questions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Parse each question's ``intent`` and scope from its text alone.

    ``declined`` holds the reason for declining to answer, or null if the question is answerable.
    """
    tokenised_df = questions.select(
        "question_id", "asked_at", "question", words(F.col("question")).alias("words")
    )
    advertiser_name = F.coalesce(_join_and_pad(F.col("phrase")), F.lit(" "))
    parsed_df = tokenised_df.join(
        _match_advertisers(tokenised_df, accounts), "question_id", "left"
    ).withColumn(
        "text", F.replace(_join_and_pad(F.col("words")), advertiser_name, F.lit(" "))
    )

    def contains_any(*phrases: str) -> Column:
        return F.col("text").rlike(f" {_typo_tolerant_pattern(*phrases)} ")

    intent = F.coalesce(
        *[
            F.when(contains_any(*keywords), label)
            for label, keywords in INTENT_PHRASES.items()
        ]
    )
    channels = F.array_intersect(F.lit(list(CHANNELS)), F.split("text", " "))
    period_pattern = rf"(?i)\b{_typo_tolerant_pattern('last', 'past')}\s+(\d{{1,4}})\s+{_typo_tolerant_pattern('days', 'day')}\b"
    explicit_days = F.regexp_extract("question", period_pattern, 1).try_cast("int")
    days = F.coalesce(explicit_days, F.when(contains_any("yesterday"), 1))
    decline_reason = (
        F.when(intent.isNull(), "unclear_intent")
        .when(intent.isin(*OUT_OF_SCOPE), "out_of_scope")
        .when(F.col("advertiser").isNull(), "unclear_advertiser")
        .when(days.isNull(), "unclear_period")
        .when(
            (F.array_size(channels) == 0) & ~contains_any(*_ALL_CHANNELS_KEYWORDS),
            "unclear_channel",
        )
    )
    return parsed_df.select(
        "question_id",
        "asked_at",
        intent.alias("intent"),
        "advertiser",
        F.when(F.array_size(channels) == 1, F.get(channels, 0)).alias("channel"),
        F.date_sub(utc_date("asked_at"), days).alias("start_date"),
        F.when(days.isNotNull(), F.date_sub(utc_date("asked_at"), 1)).alias("end_date"),
        decline_reason.alias("declined"),
    )


def answer_by_intent(
    questions: DataFrame, syncs: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build an ``answer`` struct with each row's scope totals and ``intent``-specific metrics.

    These are the cost per conversion, the totals for the preceding period of equal length, or the
    top campaigns. Fields that the intent does not request are null.
    """
    totals = known_totals(syncs, accounts)
    intent = F.col("intent")
    join_keys = [
        name
        for name in questions.columns
        if name not in ("asked_at", "intent", *_SCOPE_COLUMNS)
    ]
    period_days = F.datediff("end_date", "start_date") + 1
    prior_period = {
        name: F.date_sub(name, period_days) for name in ("start_date", "end_date")
    }
    prior_totals_df = answer_as_of(
        questions.filter(intent == "comparison").withColumns(prior_period), totals
    ).select(
        *join_keys,
        F.col("spend").alias("spend_before"),
        F.col("conversions").alias("conversions_before"),
    )
    top_campaigns_df = with_top_campaigns_as_of(
        questions.filter(intent == "top_campaigns"),
        known_totals(syncs, accounts, ["campaign_id"]),
    )
    cost = F.when(
        intent == "cost_per_conversion",
        safe_divide(F.col("spend"), F.col("conversions")),
    )
    intent_columns = (
        "cost_per_conversion",
        "spend_before",
        "conversions_before",
        "top_campaigns",
    )
    return (
        answer_as_of(questions, totals)
        .withColumn("cost_per_conversion", cost)
        .join(prior_totals_df, join_keys, "left")
        .join(top_campaigns_df.select(*join_keys, "top_campaigns"), join_keys, "left")
        .select(*join_keys, F.struct(*ANSWER_COLUMNS, *intent_columns).alias("answer"))
    )


def grade_replies(
    parsed_df: DataFrame, questions: DataFrame, syncs: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Answer the parsed questions and grade each reply against the log.

    If the log has an answered scope, a reply is ``correct`` when it matches the expected answer
    for that scope and intent, ``wrong`` when it differs, and ``missed`` when it declines.
    Otherwise it is ``declined``, or ``unverified`` if there is a reply but no expected answer.
    """
    parsed_df = materialize(parsed_df, "interpreted")
    columns = ["question_id", "source", "asked_at", "intent", *_SCOPE_COLUMNS]
    parsed_scopes_df = parsed_df.filter(F.isnull("declined")).withColumn(
        "source", F.lit("reply")
    )
    intents_df = parsed_df.select(
        "question_id", "intent", F.lit("logged").alias("source")
    )
    logged_scopes_df = filter_scoped_questions(questions).join(
        intents_df, "question_id"
    )
    scopes_df = materialize(
        parsed_scopes_df.select(columns).union(logged_scopes_df.select(columns)),
        "scopes",
    )

    def select_answer(source: str) -> Column:
        return F.max(F.when(F.col("source") == source, F.col("answer"))).alias(source)

    answers_df = (
        answer_by_intent(scopes_df, syncs, accounts)
        .groupBy("question_id")
        .agg(select_answer("reply"), select_answer("logged"))
    )
    reply, logged = F.col("reply"), F.col("logged")
    grade = (
        F.when(reply.isNull() & logged.isNull(), "declined")
        .when(reply.isNull(), "missed")
        .when(logged.isNull(), "unverified")
        .when(reply == logged, "correct")
        .otherwise("wrong")
    )
    return parsed_df.join(answers_df, "question_id", "left").select(
        "question_id",
        "intent",
        *_SCOPE_COLUMNS,
        "declined",
        "reply.*",
        grade.alias("grade"),
    )
