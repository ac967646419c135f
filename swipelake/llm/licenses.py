"""Detect licence notices with a paragraph classifier and confirm them by template matching.

A logistic regression on unigrams and bigrams predicts each paragraph's licence family. Its logit
margin over the `unknown` class is calibrated on held-out paragraphs. A prediction is confirmed if
the paragraph contains most of one of that family's templates. The trained model is a column
expression, so a scan is a single pass in the JVM without a shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    exp,
    explode,
    get,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    sign,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from swipelake.llm import license_texts
from swipelake.llm.columns import let, literal, rank_among
from swipelake.llm.frames import bounded_sample, literal_table, workspace
from swipelake.llm.license_texts import (
    FAMILIES,
    GRANT_TEMPLATES,
    IDENTIFIER_LINE,
    LicenseFamily,
)
from swipelake.sources.scratch import stored

UNKNOWN = "unknown"
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.75

# A paragraph ends at a line without words, or at a line break after sentence-ending punctuation.
_PARAGRAPH_BREAK = r"\n(?:[^\p{L}\p{N}\n]*+\n|(?<=[.!?]\n|[.!?][ \r]\n))\s*+"
_WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.[0-9]++)?"
_STOP_WORDS = "a an and are as be for in is it of or that the this to with".split()
_TEMPLATE_SCHEMA = "family string, template string, grams array<string>"
# Training variants per notice. All but the original drop about 20% of the n-grams.
_VARIANTS = 12


@dataclass(frozen=True)
class LicenseModel:
    """A linear classifier with per-family weights for each n-gram in the sorted `vocabulary`.

    Weights are relative to the `unknown` class.
    """

    families: list[str]
    vocabulary: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    calibration: tuple[float, float]
    templates: list[dict]

    def notices(self, text: Column | str) -> Column:
        """Return a notice for each paragraph not classified as `unknown`, in document order.

        Each has a zero-based `paragraph` index, `family`, `probability`, that family's closest
        `template`, the `similarity` to it and a `confirmed` flag. A paragraph has at most one
        family; ties go to the first listed. Null or empty text returns an empty array.
        """

        def classify(paragraph: Column, index: Column) -> Column:
            return let(
                self._features(paragraph), lambda ngrams: self._notice(ngrams, index)
            )

        return array_compact(transform(_split_paragraphs(text), classify))

    def _features(self, paragraph: Column) -> Column:
        """Extract a paragraph's distinct in-vocabulary n-grams.

        Relies on both words of every vocabulary bigram also being in the vocabulary.
        """
        unigrams = [ngram for ngram in self.vocabulary if " " not in ngram]

        def extract_known_ngrams(words: Column) -> Column:
            ngrams = F.filter(_ngrams(words), lambda ngram: ngram.isin(self.vocabulary))
            return when(exists(words, lambda word: word.isin(unigrams)), ngrams)

        return array_distinct(let(_tokenize(paragraph), extract_known_ngrams))

    def _notice(self, ngrams: Column, paragraph_index: Column) -> Column:
        weights = literal(self.weights, "array<array<double>>")
        slope, offset = self.calibration

        def add_weights(margins: Column, ngram: Column) -> Column:
            ngram_weights = element_at(
                weights, rank_among(ngram, self.vocabulary, "string")
            )
            return zip_with(
                margins, ngram_weights, lambda margin, weight: margin + weight
            )

        def predict(margins: Column) -> Column:
            best_index = array_position(margins, array_max(margins)).cast("int")
            family = element_at(literal(self.families, "array<string>"), best_index)
            probability = 1 / (1 + exp(-(slope * array_max(margins) + offset)))
            candidates = F.filter(
                _templates_literal(self.templates), lambda t: t["family"] == family
            )

            def build_notice(closest: Column) -> Column:
                return struct(
                    paragraph_index.alias("paragraph"),
                    family.alias("family"),
                    probability.alias("probability"),
                    closest["template"].alias("template"),
                    closest["similarity"].alias("similarity"),
                    (closest["similarity"] >= MIN_SIMILARITY).alias("confirmed"),
                )

            return when(
                probability >= MIN_PROBABILITY,
                let(_closest_template(candidates, ngrams), build_notice),
            )

        return aggregate(
            ngrams, literal(self.intercepts, "array<double>"), add_weights, predict
        )


def train_license_model(
    background: DataFrame,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    max_documents: int = 200,
) -> LicenseModel:
    """Train a classifier on the names and notices of the licence `families`.

    The `unknown` class is trained on hard negatives and on paragraphs that match no template,
    sampled from at most `max_documents` texts in `background`, which may be empty. A quarter of
    the examples are held out for calibration.
    """
    spark = background.sparkSession
    templates = [row.asDict() for row in _template_table(spark, families).collect()]
    vocabulary = sorted(
        {ngram for template in templates for ngram in template["grams"]}
    )
    class_names = [UNKNOWN, *families]
    with workspace(spark, "licenses") as scratch_dir:
        negatives_df = _sample_negative_examples(
            background, templates, vocabulary, max_documents, scratch_dir
        )
        examples_df = _build_training_examples(spark, families, vocabulary).unionByName(
            negatives_df
        )
        label = array_position(literal(class_names, "array<string>"), col("family")) - 1
        is_held_out = (pmod(xxhash64("grams"), lit(4)) == 0) & ~col("essential")
        sorted_df = examples_df.repartition(1).sortWithinPartitions(
            "family", "grams", "essential"
        )
        labelled_df = sorted_df.select(
            "grams", label.alias("label"), is_held_out.alias("held_out")
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features", binary=True
        )
        features_df = vectorizer.transform(stored(labelled_df, scratch_dir).coalesce(1))

        regression = LogisticRegression(
            regParam=1e-4, standardization=False, maxIter=40
        )
        model = regression.fit(
            features_df.where("not held_out"), {regression.family: "multinomial"}
        )
        logits = vector_to_array(col("rawPrediction"))
        margin = array_max(F.slice(logits, 2, len(families))) - logits[0]
        margins_df = model.transform(features_df.where("held_out")).select(
            array_to_vector(array(margin)).alias("features"),
            sign("label").alias("label"),
        )
        platt_model = regression.fit(stored(margins_df, scratch_dir))

    coefficients = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    return LicenseModel(
        families=class_names[1:],
        vocabulary=vocabulary,
        weights=(coefficients[1:] - coefficients[0]).T.round(3).tolist(),
        intercepts=(intercepts[1:] - intercepts[0]).tolist(),
        calibration=(float(platt_model.coefficients[0]), platt_model.intercept),
        templates=templates,
    )


def scan_licenses(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Add the `notices` of each row's text, and its confirmed `families` in alphabetical order.

    Rows are processed independently, so null and duplicate ids are allowed.
    """
    confirmed_families = F.filter("notices", lambda notice: notice["confirmed"])[
        "family"
    ]
    notices_df = documents.withColumn("notices", model.notices("text"))
    return notices_df.withColumn(
        "families", sort_array(array_distinct(confirmed_families))
    )


def _split_paragraphs(text: Column | str) -> Column:
    return split(coalesce(text, lit("")), _PARAGRAPH_BREAK)


def _tokenize(paragraph: Column) -> Column:
    normalized = replace(lower(paragraph), lit("licenc"), lit("licens"))
    return F.filter(
        regexp_extract_all(normalized, lit(_WORD_PATTERN), 0),
        lambda w: ~w.isin(*_STOP_WORDS),
    )


def _ngrams(words: Column) -> Column:
    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    return concat(words, F.slice(bigrams, 1, greatest(F.size(words) - 1, lit(0))))


def _distinct_ngrams(text_col: str) -> Column:
    return array_distinct(let(_tokenize(col(text_col)), _ngrams))


def _templates_literal(templates: list[dict]) -> Column:
    return literal(templates, f"array<struct<{_TEMPLATE_SCHEMA}>>")


def _closest_template(templates: Column, ngrams: Column) -> Column:
    """Return the template with the highest containment in `ngrams`; ties go to the longest."""

    def score_template(template: Column) -> Column:
        size = F.size(template["grams"])
        containment = F.size(array_intersect(template["grams"], ngrams)) / size
        return struct(
            containment.alias("similarity"),
            size,
            template["template"].alias("template"),
        )

    return array_max(transform(templates, score_template))


def _template_table(
    spark: SparkSession, families: Mapping[str, LicenseFamily]
) -> DataFrame:
    rows = [
        {"family": name, "template": text}
        for name, family in families.items()
        for text in (
            *map(IDENTIFIER_LINE.format, family.identifiers),
            *family.names,
            *family.notices,
        )
    ]
    templates_df = literal_table(spark, rows, "family string, template string")
    return templates_df.withColumn("grams", _distinct_ngrams("template"))


def _build_training_examples(
    spark: SparkSession, families: Mapping[str, LicenseFamily], vocabulary: list[str]
) -> DataFrame:
    """Build `(family, grams, essential)` rows, where `essential` marks an unmodified template."""
    license_names = {
        name.lower() for family in families.values() for name in family.names
    }
    negative_unigrams = [
        ngram for ngram in vocabulary if " " not in ngram and ngram not in license_names
    ]
    unknown = LicenseFamily(
        ("Other-1.0",), license_texts.OTHER_LICENSE_NAMES, license_texts.HARD_NEGATIVES
    )
    rows = [(UNKNOWN, word, 0, False) for word in negative_unigrams]
    for name, family in {UNKNOWN: unknown, **families}.items():
        rows += [
            (name, grant.format(license_name), 0, grant == "{}")
            for license_name in family.names
            for grant in GRANT_TEMPLATES
        ]
        rows += [
            (name, text, variant, variant == 0)
            for text in (
                *map(IDENTIFIER_LINE.format, family.identifiers),
                *family.notices,
            )
            for variant in range(_VARIANTS)
        ]
    columns = ("family", "text", "variant", "essential")
    examples_df = literal_table(
        spark,
        [dict(zip(columns, row, strict=True)) for row in rows],
        "family string, text string, variant int, essential boolean",
    )
    variant = col("variant")
    sampled_ngrams = F.filter(
        _distinct_ngrams("text"),
        lambda ngram: (variant == 0) | (F.hash(ngram, variant) % 5 != 0),
    )
    return examples_df.select("family", sampled_ngrams.alias("grams"), "essential")


def _sample_negative_examples(
    documents: DataFrame,
    templates: list[dict],
    vocabulary: list[str],
    limit: int,
    scratch_dir: str,
) -> DataFrame:
    """Sample `unknown` examples: in-vocabulary n-grams of paragraphs that match no template."""
    sample_df = bounded_sample(documents.select("text"), limit)
    known_ngrams = array_intersect(
        _distinct_ngrams("text"), literal(vocabulary, "array<string>")
    )
    paragraphs_df = sample_df.select(explode(_split_paragraphs("text")).alias("text"))
    distinct_df = stored(
        paragraphs_df.select(sort_array(known_ngrams).alias("grams")).distinct(),
        scratch_dir,
    )
    similarity = _closest_template(_templates_literal(templates), col("grams"))[
        "similarity"
    ]
    unmatched_df = distinct_df.where(similarity < MIN_SIMILARITY)
    return unmatched_df.withColumns({"family": lit(UNKNOWN), "essential": lit(False)})
