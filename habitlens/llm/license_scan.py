"""License notice detection with a paragraph classifier built on native Spark SQL functions.

A multinomial logistic regression over unigrams and bigrams assigns each paragraph to a license
family or the *unknown* class. The weights are stored in a DataFrame, so scoring is a join and a
sum. Probabilities are calibrated on held-out paragraphs. A prediction is confirmed only if the
paragraph also contains most of one of the predicted family's templates.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.llm import license_texts
from habitlens.llm.frames import (
    nest_columns,
    array_literal,
    checkpoint_to_storage,
    text_join_key,
    unnest_columns,
)
from habitlens.llm.license_texts import UNKNOWN
from habitlens.operators.joins import create_single_row_df

# A paragraph ends at a blank line, or at a line break after the end of a sentence.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"
_WORD = r"[\p{L}\p{N}]+"
# Stop words, single characters and numbers are used only in bigrams with a content word.
_STOP_WORDS = """
    about all an and any are as at be by can for from in is it its may more no not of off on or
    that the their they this to us was will with you
""".split()

_CV_FOLDS = 5
_TEMPERATURES = [0.5, 0.7, 1.0, 1.4, 2.0]
_UNKNOWN_BIASES = [-2.0, -1.0, 0.0, 1.0, 2.0]
_PARAGRAPH_KEYS = ["doc_id", "owner", "version", "paragraph"]


class LicenseModel(NamedTuple):
    """A calibrated classifier. ``weights`` maps each ``gram`` to one weight per license family."""

    families: list[str]
    intercepts: list[float]
    weights: DataFrame
    words: list[str]
    templates: DataFrame


def fit_license_model(
    docs: DataFrame, background_rows: int = 500, text_col: str = "text"
) -> LicenseModel:
    """Train on the notices in ``license_texts`` and background paragraphs from the corpus.

    The background sample takes one paragraph from each of at most ``background_rows`` documents,
    selected by hash. Paragraphs that match a template are dropped and the rest are labelled
    unknown. The vocabulary comes only from the notices, so model size is independent of the
    corpus. One fifth of the examples is held out to fit the temperature and unknown-class bias.
    """
    spark = docs.sparkSession
    templates = _literal_dataframe(
        spark, license_texts.templates(), "family string, template string"
    )
    templates = templates.withColumn("words", _words(F.col("template")))
    templates = templates.select(
        "family", "template", _bigrams(F.col("words")).alias("pairs")
    )
    notices = _literal_dataframe(
        spark, license_texts.labelled_paragraphs(), "family string, text string"
    )
    notices = notices.select("family", _words(F.col("text")).alias("words"))
    ngrams = F.array_sort(
        F.array_distinct(F.flatten(F.collect_list(_ngram_features(F.col("words")))))
    )
    vocabulary, notice_families = notices.agg(ngrams, F.collect_set("family")).first()
    families = [UNKNOWN, *sorted(set(notice_families) - {UNKNOWN})]

    examples = notices.unionByName(
        _sample_background(docs, text_col, background_rows, templates)
    ).select(
        F.xxhash64("words").alias("example"),
        (
            F.array_position(array_literal(families, "array<string>"), F.col("family"))
            - 1
        ).alias("label"),
        _ngram_features(F.col("words")).alias("grams"),
    )
    examples = checkpoint_to_storage(examples, "license-examples").coalesce(1)
    is_holdout = F.pmod("example", F.lit(_CV_FOLDS)) == 0
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    lr_model = estimator.fit(vectorizer.transform(examples.filter(~is_holdout)))

    rows = list(zip(vocabulary, lr_model.coefficientMatrix.toArray().T.tolist()))
    model = LicenseModel(
        families,
        lr_model.interceptVector.toArray().tolist(),
        checkpoint_to_storage(
            _literal_dataframe(spark, rows, "gram string, weights array<double>"),
            "license-weights",
        ),
        [ngram for ngram in vocabulary if " " not in ngram],
        templates,
    )
    return _calibrate(model, examples.filter(is_holdout))


def classify_paragraphs(
    docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the paragraphs, indexed from 0, whose predicted class is a license ``family``.

    Each row has the class ``probability``, the family's best-matching ``template``, and
    ``similarity``, the fraction of that template's bigrams found in the paragraph. Duplicate
    input rows are reported once.
    """
    paragraphs = docs.select(
        F.col(id_col).alias("doc_id"),
        *(value.alias(name) for name, value in text_join_key(id_col, text_col).items()),
        F.posexplode(F.split(text_col, _PARAGRAPH_BREAK)).alias("paragraph", "text"),
    )
    # explode(array(...)) blocks pushdown of the filter below, which would tokenize the text twice.
    tokenized = paragraphs.withColumn(
        "words", F.explode(F.array(_words(F.col("text"))))
    )
    # Every feature contains a vocabulary word, so paragraphs without one can be skipped as unknown.
    candidates = tokenized.filter(
        F.exists("words", lambda word: word.isin(model.words))
    )
    scored = _logits(
        candidates.withColumn("grams", _ngram_features(F.col("words"))),
        model,
        _PARAGRAPH_KEYS,
    )

    max_logit = F.array_max("logits")
    argmax = F.array_position("logits", max_logit).cast("int")
    predictions = scored.select(
        *_PARAGRAPH_KEYS,
        "grams",
        F.element_at(array_literal(model.families, "array<string>"), argmax).alias(
            "family"
        ),
        F.exp(max_logit - _log_sum_exp(F.col("logits"))).alias("probability"),
    )
    similarity = _bigram_containment(F.col("pairs"), F.col("grams")).alias("similarity")
    best_template = F.max(F.struct(similarity, F.size("pairs"), "template")).alias(
        "closest"
    )
    with_templates = predictions.join(F.broadcast(model.templates), "family")
    prediction_cols = [*_PARAGRAPH_KEYS, "family", "probability"]
    best_matches = with_templates.groupBy(*prediction_cols).agg(best_template)
    return best_matches.select(
        *prediction_cols, "closest.template", "closest.similarity"
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``licenses``, the sorted families confirmed anywhere in the text, and all ``findings``.

    A finding is a row from ``classify_paragraphs``, marked ``confirmed`` if it meets both
    thresholds. Ties resolve to unknown first, then alphabetically by family. Null and empty texts
    get empty arrays in both columns, and long texts are not truncated. All rows are preserved,
    including duplicates and null ids. Existing columns with the output names are overwritten.
    """
    join_key = text_join_key(id_col, text_col)
    is_confirmed = (F.col("probability") >= min_probability) & (
        F.col("similarity") >= min_similarity
    )
    finding = F.struct(
        "paragraph",
        "family",
        "probability",
        "template",
        "similarity",
        is_confirmed.alias("confirmed"),
    )
    by_doc = classify_paragraphs(docs, model, id_col, text_col).groupBy(*join_key)
    by_doc = checkpoint_to_storage(
        by_doc.agg(F.sort_array(F.collect_list(finding)).alias("findings")), "findings"
    )
    findings = F.coalesce("findings", F.array())
    families = F.filter(findings, lambda entry: entry["confirmed"])["family"]
    return unnest_columns(
        nest_columns(docs, **join_key).join(by_doc, list(join_key), "left"),
        licenses=F.sort_array(F.array_distinct(families)),
        findings=findings,
    )


def _literal_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]
    records = array_literal(
        [dict(zip(names, row)) for row in rows], f"array<struct<{schema}>>"
    )
    return create_single_row_df(spark).select(F.inline(records))


def _words(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(_WORD), 0)


def _is_content_word(word: Column) -> Column:
    return (F.length(word) > 1) & ~word.isin(_STOP_WORDS) & ~word.rlike(r"^\d+$")


def _bigrams(words: Column) -> Column:
    def make_bigram(first: Column, second: Column) -> Column:
        return F.when(
            _is_content_word(first) | _is_content_word(second),
            F.concat(first, F.lit(" "), second),
        )

    next_words = F.slice(words, 2, F.size(words))
    return F.array_distinct(F.array_compact(F.zip_with(words, next_words, make_bigram)))


def _ngram_features(words: Column) -> Column:
    return F.array_union(F.filter(words, _is_content_word), _bigrams(words))


def _bigram_containment(bigrams: Column, ngrams: Column) -> Column:
    return F.size(F.array_intersect(bigrams, ngrams)) / F.size(bigrams)


def _log_sum_exp(values: Column) -> Column:
    max_value = F.array_max(values)
    return max_value + F.log(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_value))
    )


def _sample_background(
    docs: DataFrame, text_col: str, sample_rows: int, templates: DataFrame
) -> DataFrame:
    hash_bucket = F.pmod(F.xxhash64(text_col), F.lit(max(docs.count(), 1))).alias("lot")
    texts = docs.select(F.col(text_col).alias("text"), hash_bucket).filter(
        F.col("text") != ""
    )
    sampled = (
        texts.filter(F.col("lot") < sample_rows)
        .distinct()
        .orderBy("lot", "text")
        .limit(sample_rows)
    )
    paragraphs = F.split("text", _PARAGRAPH_BREAK)
    paragraph = paragraphs[F.pmod(F.hash("text"), F.size(paragraphs))]
    template_bigrams = templates.agg(F.collect_list("pairs")).scalar()
    tokenized = sampled.select(
        _words(paragraph).alias("words"), template_bigrams.alias("known")
    )
    tokenized = tokenized.withColumn("pairs", _bigrams(F.col("words")))
    has_notice = F.exists(
        "known", lambda bigrams: _bigram_containment(bigrams, F.col("pairs")) > 0.5
    )
    return tokenized.filter(~has_notice).select(F.lit(UNKNOWN).alias("family"), "words")


def _logits(df: DataFrame, model: LicenseModel, keys: list[str]) -> DataFrame:
    """Return the in-vocabulary ``grams`` and per-family logits for each key that has a feature."""
    exploded = df.select(*keys, F.explode("grams").alias("gram"))
    in_vocab = exploded.join(F.broadcast(model.weights), "gram", "left_semi").groupBy(
        *keys
    )
    # Join the weights after grouping by paragraph so that only the n-grams are shuffled.
    ngrams = in_vocab.agg(F.explode(F.collect_set("gram")).alias("gram"))
    logits = (
        F.sum(F.col("weights")[class_idx]) + bias
        for class_idx, bias in enumerate(model.intercepts)
    )
    weighted = ngrams.join(F.broadcast(model.weights), "gram").groupBy(*keys)
    return weighted.agg(
        F.collect_list("gram").alias("grams"), F.array(*logits).alias("logits")
    )


def _calibrate(model: LicenseModel, examples: DataFrame) -> LicenseModel:
    """Grid search temperature and unknown-class bias by held-out log loss, and apply the best."""
    grid = [
        {"temperature": t, "shift": s}
        for t, s in product(_TEMPERATURES, _UNKNOWN_BIASES)
    ]
    params = F.inline(
        array_literal(grid, "array<struct<temperature: double, shift: double>>")
    )
    trials = _logits(examples, model, ["example", "label"]).select(
        "label", "logits", params
    )

    def calibrate_logit(logit: Column, class_idx: Column) -> Column:
        return (logit + F.when(class_idx == 0, F.col("shift")).otherwise(0)) / F.col(
            "temperature"
        )

    logits = F.col("logits")
    loss = F.avg(_log_sum_exp(logits) - logits[F.col("label").cast("int")]).alias(
        "loss"
    )
    calibrated = trials.withColumn("logits", F.transform(logits, calibrate_logit))
    losses = calibrated.groupBy("temperature", "shift").agg(loss)
    _, temperature, shift = min(losses.select("loss", "temperature", "shift").collect())
    unknown_intercept, *family_intercepts = model.intercepts
    scaled_weights = F.transform("weights", lambda weight: weight / temperature)
    return model._replace(
        intercepts=[
            bias / temperature
            for bias in (unknown_intercept + shift, *family_intercepts)
        ],
        weights=model.weights.withColumn("weights", scaled_weights),
    )
