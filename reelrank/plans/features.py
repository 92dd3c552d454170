"""Item text features over the catalogue: documents, tokens, document frequencies, TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import clean as C
from reelrank.operators import text as X
from reelrank.plans.sql_common import CATALOGUE_CTE
from reelrank.session import run_path
from reelrank.sources import read_movies, write_table


def _catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.catalogue(read_movies(spark, base_dir))


def movie_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each catalogue movie's text: title, a space, genres with pipes as spaces."""
    return X.documents(_catalogue(spark, base_dir))


MOVIE_DOCUMENTS_SQL = f"""
WITH {CATALOGUE_CTE}
SELECT movie_id, CASE WHEN genres IS NULL THEN title ELSE title || ' ' || replace(genres, '|', ' ') END AS doc
FROM catalogue
"""


def movie_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased white-space tokens of each document with genres, English stop words removed."""
    return X.tokens(_catalogue(spark, base_dir))


# MLlib's default English stop words (181), for the SQL statements.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers "
    "herself it its itself they them their theirs themselves what which who whom this that these those am is "
    "are was were be been being have has had having do does did doing a an the and but if or because as until "
    "while of at by for with about against between into through during before after above below to from up "
    "down in out on off over under again further then once here there when where why how all any both each few "
    "more most other some such no nor not only own same so than too very s t can will just don should now i'll "
    "you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're "
    "i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't "
    "wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's "
    "what's when's where's who's why's would"
).split(" ")
STOP_WORDS_SQL_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

# Tokens: lower-case, strip trailing white space (Java's split drops trailing
# empty strings), split on each white-space character, drop stop words.
TOKENS_CTE = f"""
{CATALOGUE_CTE},
docs AS (
    SELECT movie_id, lower(title || ' ' || replace(genres, '|', ' ')) AS doc
    FROM catalogue WHERE genres IS NOT NULL
),
toks AS (
    SELECT movie_id,
           list_filter(string_split_regex(rtrim(doc, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[ \\t\\n\\x0B\\f\\r]'),
                       lambda t: NOT list_contains({STOP_WORDS_SQL_LIST}, t)) AS tokens
    FROM docs
)"""

MOVIE_TOKENS_SQL = f"""
WITH {TOKENS_CTE}
SELECT movie_id, tokens FROM toks
"""


def term_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents containing each term and its inverse document frequency, unhashed."""
    toks = X.tokens(_catalogue(spark, base_dir))
    n_docs = toks.count()
    return X.document_frequency(X.term_counts(toks), n_docs).select("term", "df", "idf")


TERM_DOCUMENT_FREQUENCY_SQL = f"""
WITH {TOKENS_CTE},
n AS (SELECT count(*) AS n FROM toks),
tf AS (SELECT DISTINCT movie_id, unnest(tokens) AS term FROM toks)
SELECT term, count(*) AS df, ln((n.n + 1.0) / (count(*) + 1.0)) AS idf
FROM tf, n GROUP BY term, n.n
"""


def tfidf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unhashed TF-IDF weight of every term of every catalogue document."""
    return X.tfidf_weights(X.tokens(_catalogue(spark, base_dir)))


TFIDF_CTE = f"""
{TOKENS_CTE},
n AS (SELECT count(*) AS n FROM toks),
tf AS (SELECT movie_id, term, count(*) AS tf FROM (SELECT movie_id, unnest(tokens) AS term FROM toks) GROUP BY ALL),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (SELECT movie_id, term, tf, tf * ln((n.n + 1.0) / (df + 1.0)) AS weight FROM tf JOIN dfs USING (term), n)"""

TFIDF_WEIGHTS_SQL = f"""
WITH {TFIDF_CTE}
SELECT movie_id, term, tf, weight FROM w
"""


def hashed_term_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term counts of each document in 4096 hashed buckets, collisions adding up."""
    return X.hashed_term_counts(X.tokens(_catalogue(spark, base_dir)), X.DEFAULT_NUM_FEATURES)


def item_features(spark: SparkSession, base_dir: str, num_features: int = X.DEFAULT_NUM_FEATURES) -> DataFrame:
    """Hashed TF-IDF item features in long form: (movie_id, feature, weight)."""
    return X.hashed_tfidf(X.tokens(_catalogue(spark, base_dir)), num_features)


def build_item_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit TF-IDF (4096 hashed buckets, English stop words) over the catalogue and write the feature table."""
    out = run_path(spark, "item_features")
    return write_table(item_features(spark, base_dir), out)


def catalogue_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens with their documents, for inspection."""
    cat = _catalogue(spark, base_dir)
    return X.tokens(cat).join(X.documents(cat), "movie_id").select("movie_id", "doc", F.col("tokens"))
