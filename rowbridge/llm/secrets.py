"""Find leaked credentials, and drop false positives with a random forest.

Candidates are long tokens with digits, keys of known formats, and every value assigned
to a credential keyword.  The forest judges each by its length, how its characters
alternate, how much of it is dictionary words, the path it was found under and the
words beside it.  Everything runs as Spark expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowbridge.llm.graph import stage
from rowbridge.session import run_dir

KEYWORDS = ("password", "passwd", "pwd", "secret", "token", "key", "apikey", "api_key", "auth", "credential", "bearer")
# A name with a keyword in it, and what stands between it and its value.  Padded base64 is
# no name.  The first condition only passes over ordinary words quickly.
ASSIGNED = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_.-]*+[\"'`\]\\]{0,3}[ \t]*[:=>])(?![A-Za-z0-9+/]{20,}={1,2}(?:\s|$))(?i:[A-Za-z0-9+/_.=-]*?(?:" + "|".join(KEYWORDS) + r")[A-Za-z0-9_-]{0,40})"
            r"[\"'`\]\\]{0,3}[ \t]*(?::=|=>|={1,3}|:|>)[ \t]*(?:\*\*[ \t]+)?(?i:(?:bearer|basic)[ \t]+)?")
# A value in quotes, or up to a space, a closing tag or the next setting, less closing marks.
VALUE = (r"(?:\"(?!\").*?(?<!\\)(?=\")|'(?!').*?(?<!\\)(?=')|`(?!`).*?(?=`)"
         r"|[^\s\"'`<]\S*?(?=[\"'`.,;:)\]}>]{0,3}(?:\s|$)|</|[&;,][\"']?[A-Za-z0-9_.-]{1,40}[\"']?[=:]))")
# Keys whose issuer marks them by their first characters.
KNOWN = (r"(?<![A-Za-z0-9])(?:A[KS]IA[A-Z0-9]{16}|gh[oprsu]_[A-Za-z0-9]{20,}|github_pat_[A-Za-z0-9_]{20,}|glpat-[A-Za-z0-9_-]{16,}|xox[a-z]-[A-Za-z0-9-]{10,}"
         r"|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}|sk-(?:(?:ant|proj)-[A-Za-z0-9_-]{20,}|[A-Za-z0-9]{20,})|AIza[A-Za-z0-9_-]{35}|npm_[A-Za-z0-9]{30,}|hf_[A-Za-z0-9]{30,}"
         r"|SG\.[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}|eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*)")
# A token of 16 or more credential characters with a digit among them.
LONG = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}"
CANDIDATE = f"(?<![A-Za-z0-9])(?:{ASSIGNED}{VALUE}|{KNOWN}|{LONG})"
# Words that ordinary names, paths and placeholders are made of.
DICTIONARY = (
    "about", "access", "account", "admin", "article", "author", "build", "cache", "change", "client", "code", "commit", "common", "config", "content", "copy",
    "data", "date", "default", "demo", "document", "dummy", "error", "event", "example", "fake", "file", "font", "from", "group", "have", "header", "home",
    "html", "http", "image", "index", "info", "input", "item", "label", "language", "level", "line", "link", "list", "local", "main", "message", "model",
    "module", "name", "number", "order", "output", "page", "path", "placeholder", "post", "product", "project", "public", "query", "release", "report",
    "request", "result", "sample", "script", "search", "server", "service", "session", "source", "start", "style", "system", "table", "test", "text",
    "that", "time", "title", "type", "update", "user", "value", "version", "video", "view", "with", "your",
)
# Labelled findings that the forest is trained on at most.
MAX_FINDINGS = 1 << 15
TREES, DEPTH, SEED = 40, 8, 5
FEATURES = ("f_length", "f_changes", "f_upper", "f_digits", "f_hex", "f_symbols", "f_known", "f_dictionary", "f_path_depth", "f_path_test", "f_keyword", "f_assigned", "f_quoted", "f_word_before", "f_word_after")


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate of every text: ``doc_id``, ``place`` in the text from 0, ``path``, ``before``, ``token``, ``after``.

    ``before`` and ``after`` are up to 40 characters beside it.  A value assigned to a
    keyword is a token without its name and quotes.  Null and empty texts have none.
    """
    text = F.col(text_col)
    found = docs.where(text.rlike(CANDIDATE)).select(
        F.col(id_col).alias("doc_id"), F.col(path_col).cast("string").alias("path"), F.regexp_extract_all(text, F.lit(CANDIDATE), 0).alias("tokens"),
        F.transform(F.split(text, CANDIDATE, -1), lambda g: F.struct(F.left(g, F.lit(40)).alias("head"), F.right(g, F.lit(40)).alias("tail"))).alias("gaps"))
    at = found.select("doc_id", "path", "gaps", F.posexplode("tokens").alias("place", "match"))
    named = at.withColumn("name", F.regexp_extract("match", f"^({ASSIGNED}[\"'`]?)(?=.)", 1))
    before = F.right(F.concat(F.col("gaps")[F.col("place")]["tail"], "name"), F.lit(40))
    return named.select("doc_id", "place", "path", before.alias("before"), F.substr("match", F.length("name") + 1).alias("token"), F.col("gaps")[F.col("place") + 1]["head"].alias("after"))


def _share(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.length(text)


def with_features(candidates: DataFrame) -> DataFrame:
    """``candidates`` with the forest's inputs; a missing path or neighbour counts as empty."""
    # The value alone, where the token has its name in it: name=value.
    value = F.regexp_replace("token", r"^[A-Za-z_-]+=(?=.)", "")
    before, after, path = (F.coalesce(F.col(c), F.lit("")) for c in ("before", "after", "path"))
    named = F.lower(F.concat(before, F.regexp_extract("token", r"^([A-Za-z_-]+=)(?=.)", 1)))
    words = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    change = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"
    values = {
        "f_length": F.length(value), "f_changes": _share(value, change), "f_upper": _share(value, "[A-Z]"), "f_digits": _share(value, "[0-9]"),
        "f_hex": value.rlike("^[0-9a-f]+$"), "f_symbols": _share(value, "[^A-Za-z0-9]"), "f_known": value.rlike(KNOWN),
        "f_dictionary": 1 - F.length(F.regexp_replace(F.lower(value), words, "")) / F.length(value),
        "f_path_depth": F.regexp_count(path, F.lit("/")), "f_path_test": F.lower(path).rlike("test|example|sample|doc|mock"),
        "f_keyword": named.rlike(f"({'|'.join(KEYWORDS)})[^a-z]{{0,8}}$"), "f_assigned": named.rlike(r"[=:>][\s*]*((bearer|basic)\s+)?[\"'`]?$"), "f_quoted": before.rlike("[\"'`]$") & after.rlike("^[\"'`]"),
        "f_word_before": F.length(F.regexp_extract(before, r"(\S*)\s*$", 1)), "f_word_after": F.length(F.regexp_extract(after, r"^\s*(\S*)", 1)),
    }
    return candidates.withColumns({k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in values.items()})


def train_filter(findings: DataFrame, max_findings: int = MAX_FINDINGS) -> PipelineModel | None:
    """Forest from labelled findings: a candidate's columns and ``label``, 1 for a real secret.

    Takes a fixed pseudorandom choice of at most ``max_findings``.  Without findings of
    both labels there is nothing to learn, and no model.
    """
    rows = stage(with_features(findings.where("label is not null and token is not null")).select(*FEATURES, F.col("label").cast("double").alias("label"), F.xxhash64("token", "before", "after").alias("h"))
                 .orderBy("h", *FEATURES).limit(max_findings))
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(labelCol="label", featuresCol="inputs", probabilityCol="votes", predictionCol="guess", rawPredictionCol="raw", numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    inputs = VectorAssembler(inputCols=list(FEATURES), outputCol="inputs")
    # A trained model holds on to its session, which tasks cannot receive; a saved one does not.
    path = run_dir(findings.sparkSession, "secret-forest")
    forest.fit(inputs.transform(rows)).save(path)
    return PipelineModel([inputs, RandomForestClassificationModel.load(path)])


def scan_secrets(candidates: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Judge candidates: ``doc_id``, ``place``, ``masked``, ``sha256``, ``score``, ``is_secret``.

    The token itself is not returned, only its first characters and its hash.  Without
    a model every candidate counts as a secret.
    """
    scored = with_features(candidates)
    score = vector_to_array("votes")[1] if model else F.lit(1.0)
    masked = F.concat(F.left("token", F.lit(4)), F.lit("..."), F.length("token").cast("string"))
    return (model.transform(scored) if model else scored).select("doc_id", "place", masked.alias("masked"), F.sha2("token", 256).alias("sha256"), score.alias("score")).withColumn("is_secret", F.col("score") >= 0.5)
