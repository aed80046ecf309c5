"""Movie content features as sparse ``movie_id, feature, value`` rows. A missing row means zero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import text, vectors
from reelrank.runtime import materialize, union_all

# Number of unigrams and bigrams used as text features.
VOCABULARY_SIZE = 300
# Maximum number of a movie's tags collected into one row.
RUN_PIECES = 4096
# Stop word lists up to this size are inlined in the query plan; longer lists use an anti join.
INLINE_STOP_WORDS = 2000

# Feature names and prefixes.
GENRE_PREFIX = "genre__"
TEXT_PREFIX = "tag__"
DECADE_PREFIX = "decade__"
GENRE_COUNT = "genre_count"
RECENCY = "recency_score"


def _feature_struct(name: Column | str, value: Column | float) -> Column:
    return F.struct(
        F.lit(name).alias("feature"), F.lit(value).cast("double").alias("value")
    )


def _explode_features(movies: DataFrame, features: Column) -> DataFrame:
    return movies.select("movie_id", F.inline(features)).where(F.col("value") != 0)


def build_genre_features(catalog: DataFrame) -> DataFrame:
    """Build multi-hot genre indicators and an unscaled genre count."""
    genres = text.parse_valid_genres("genres")
    indicators = F.transform(
        F.array_distinct(genres),
        lambda genre: _feature_struct(F.concat(F.lit(GENRE_PREFIX), genre), 1),
    )
    return _explode_features(
        catalog,
        F.array_append(indicators, _feature_struct(GENRE_COUNT, F.size(genres))),
    )


def build_year_features(catalog: DataFrame) -> DataFrame:
    """Build a one-hot decade indicator and a recency score (the release year, min-max scaled over the catalog)."""
    year = F.col("release_year")
    min_year, max_year = catalog.agg(
        F.zeroifnull(F.min(year)), F.zeroifnull(F.max(year))
    ).first()
    decade = _feature_struct(
        F.concat(F.lit(DECADE_PREFIX), (year - year % 10).cast("string"), F.lit("s")), 1
    )
    recency = _feature_struct(RECENCY, (year - min_year) / max(max_year - min_year, 1))
    return _explode_features(catalog.where(year.isNotNull()), F.array(decade, recency))


def _tokenize_in_chunks(
    catalog: DataFrame, tags: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Tokenize each movie's text (title, genres, then sorted tags) into consecutive chunks.

    The sorted text segments are range-partitioned and then chunked, so a movie with very many distinct tags is
    tokenized across multiple tasks and never has to fit in a single row.
    """
    metadata_segments = catalog.select(
        "movie_id",
        F.lit(False).alias("is_tag"),
        F.lower(F.concat_ws(" ", "clean_title", "genres")).alias("piece"),
    )
    tag_segments = tags.join(catalog, "movie_id", "left_semi").select(
        "movie_id", F.lit(True).alias("is_tag"), F.col("tag").alias("piece")
    )
    sort_keys = ["movie_id", "is_tag", "piece"]
    segments = (
        metadata_segments.unionByName(tag_segments)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    text_chunks = (
        segments.withColumn(
            "run", F.expr(f"monotonically_increasing_id() div {RUN_PIECES}")
        )
        .groupBy("movie_id", "run")
        .agg(
            F.sort_array(F.collect_list(F.struct("is_tag", "piece")))["piece"].alias(
                "pieces"
            )
        )
    )
    token_chunks = text_chunks.select(
        "movie_id",
        "run",
        text.tokenize_words(F.array_join("pieces", " ")).alias("tokens"),
    )
    return _remove_stop_words(token_chunks, stop_words.select("word").dropna())


def _remove_stop_words(chunks: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove stop words from each chunk's ``tokens``, preserving order. Chunks left empty may be dropped."""
    stop_word_list = [row.word for row in stop_words.take(INLINE_STOP_WORDS + 1)]
    if len(stop_word_list) <= INLINE_STOP_WORDS:
        return chunks.withColumn(
            "tokens", F.filter("tokens", lambda token: ~token.isin(stop_word_list))
        )
    return (
        chunks.select(
            "movie_id", "run", F.posexplode("tokens").alias("position", "word")
        )
        .join(stop_words, "word", "left_anti")
        .groupBy("movie_id", "run")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "word")))["word"].alias(
                "tokens"
            )
        )
    )


def term_occurrences(
    catalog: DataFrame, tags: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Count the unigrams and bigrams in each movie's text after stop word removal."""
    chunks = materialize(_tokenize_in_chunks(catalog, tags, stop_words)).where(
        F.size("tokens") > 0
    )
    bigrams = F.expr(
        "transform(slice(tokens, 2, size(tokens)), (word, i) -> concat(tokens[i], ' ', word))"
    )
    chunk_terms = chunks.select(
        "movie_id", F.explode(F.concat("tokens", bigrams)).alias("term")
    )

    boundaries = chunks.selectExpr(
        "movie_id",
        "run",
        "tokens[0] as first_word",
        "element_at(tokens, -1) as last_word",
    )
    previous_word = F.lag("last_word").over(
        Window.partitionBy("movie_id").orderBy("run")
    )
    boundary_bigrams = boundaries.select(
        "movie_id", F.concat(previous_word, F.lit(" "), "first_word").alias("term")
    ).dropna()

    terms = chunk_terms.unionByName(boundary_bigrams)
    return terms.groupBy("movie_id", "term").agg(F.count("*").alias("occurrences"))


def vocabulary(
    occurrences: DataFrame, catalog_size: int, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the ``size`` most frequent terms with their smoothed inverse document frequency."""
    terms = occurrences.groupBy("term").agg(
        F.sum("occurrences").alias("term_count"), F.count("*").alias("movie_count")
    )
    idf = 1 + F.log((1 + catalog_size) / (1 + F.col("movie_count")))
    return (
        terms.orderBy(F.desc("term_count"), "term").limit(size).withColumn("idf", idf)
    )


def compute_tfidf(terms: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Compute the TF-IDF ``weight`` of each vocabulary term in each movie, L2-normalized per movie."""
    tfidf = F.col("occurrences") * F.col("idf")
    norm = F.sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("movie_id")))
    return occurrences.join(terms, "term").select(
        "movie_id", "term", "occurrences", (tfidf / norm).alias("weight")
    )


def build_text_features(term_weights: DataFrame) -> DataFrame:
    feature = F.concat(F.lit(TEXT_PREFIX), "term")
    return term_weights.select(
        "movie_id", feature.alias("feature"), F.col("weight").alias("value")
    )


def by_movie(*features: DataFrame) -> DataFrame:
    """Combine feature DataFrames into one ``features`` array per movie, without rescaling."""
    sorted_features = F.sort_array(F.collect_list(F.struct("feature", "value")))
    return (
        union_all(features).groupBy("movie_id").agg(sorted_features.alias("features"))
    )


def content_vectors(movies: DataFrame) -> DataFrame:
    """Convert each movie's ``features`` to a ``content`` vector."""
    content = vectors.vector(
        F.transform("features.feature", vectors.name_key), F.col("features.value")
    )
    return movies.select("movie_id", content.alias("content"))


def genre_key(genre: Column) -> Column:
    """Return the key of a genre's indicator in the content vectors."""
    return vectors.name_key(F.concat(F.lit(GENRE_PREFIX), genre))
