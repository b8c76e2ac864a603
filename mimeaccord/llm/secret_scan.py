"""Secrets in texts: candidate strings judged by a random forest.

Values assigned to the name of a credential, tokens of known formats, and long strings of
letters and digits are candidates. Many are harmless (identifiers,
numbers, hashes), so a forest trained on labelled findings decides by a candidate's length,
its character transitions, how much of it dictionary words cover, the document's path and
the neighbouring words. All steps are DataFrame expressions and Spark's own forest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimeaccord.llm.common import bounded_sample, written
from mimeaccord.operators.context import sized_lookup
from mimeaccord.workspace import new_work_dir

# Names that secrets are assigned to; not "author", "secretary" or "tokenizer".
CREDENTIAL_NAME = r"(?i)(token(?!i[sz])|secret(?!ar)|passw(or)?d|passphrase|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth(?!or(?!i[sz]))|credential)"
SCHEME = r"(?:[Bb]earer|[Bb]asic|[Tt]oken)[ \t]"
ASSIGNED = rf"[\"']?\s*[:=]+>?\s*[\"']?(?:{SCHEME}+)?$"
# Tokens that are known by their form.
TOKEN = (
    r"(?:(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])|gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,}|glpat-[\w-]{20,}|xox[a-z]-[A-Za-z0-9-]{10,}"
    r"|[sr]k_(?:live|test)_[A-Za-z0-9]{16,}|sk-[\w-]{20,}|AIza[\w-]{35}|npm_[A-Za-z0-9]{36}|hf_[A-Za-z0-9]{30,}"
    r"|SG\.[\w-]{16,}\.[\w-]{16,}|eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]*"
    r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]++-----END [A-Z ]{0,20}PRIVATE KEY-----)"
)
# What stands before a value on its line. The first part is quick and rules out most places.
_BEFORE = rf"(?<=[:=]>?[ \t]{{0,8}}[\"']?(?:{SCHEME}{{1,4}})?)(?<={CREDENTIAL_NAME}(?-i)\w{{0,24}}[\"']?[ \t]{{0,8}}[:=]{{1,3}}>?[ \t]{{0,8}}[\"']?(?:{SCHEME}{{1,4}})?)(?!{SCHEME})"
# A quoted value goes to its closing quote, any other to the next space, quote, comma or semicolon.
VALUE = (
    _BEFORE + r"(?:(?<=\")(?:[^\"\\\r\n]++|\\.)++(?=\")|(?<=')(?:[^'\\\r\n]++|\\.)++(?=')|[^\s\"',;:=>][^\s\"',;]*+)"
)
# At least 16 characters in a row, one of them a digit.
LONG = r"(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"
CANDIDATE = rf"(?<![A-Za-z0-9+/_-])(?:{TOKEN}|{LONG})|{VALUE}"
# Code that fetches a value, and values that say there is none.
REFERENCE = r"^(?:[A-Za-z_][\w.]*[(\[].*|[$]?[{(].*|[$][A-Za-z_]\w*|(?i:none|null|nil|true|false|undefined))$"
HARMLESS_NAME = r"(?i)(sha-?[0-9]*|md5|checksum|digest|commit|revision|uuid|guid|example|sample|card|phone|isbn)\W*$"
TEST_PATH = r"(?i)(^|[/_.-])(tests?|examples?|samples?|docs?|fixtures?|mocks?)([/_.-]|$)"
# What people write where a secret would stand.
PLACEHOLDERS = (
    "changeme", "your-api-key", "YOUR_TOKEN_HERE", "xxxxxxxxxxxxxxxx", "example-secret", "<password>", "********", "insert_key_here",
    "dummy", "placeholder", "REDACTED", "todo", "sample-token-1234", "test-password",
)
PLACEHOLDER = r"(?i)(change[ _-]?me|your[ _-]|_here|x{4,}|example|<.*>|\*{3,}|\.{3,}|insert|dummy|placeholder|redacted|todo|sample|^test)"
# Capital and small letters and digits, as in most keys and few other strings.
MIXED = r"(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])"
# What generated secrets are assigned to.
ASSIGNMENTS = ('api_key = "', "password: ", "export SECRET_TOKEN=", "'access-key' => '", "Authorization: Bearer ", '"passwd": "')
MASK = "[secret]"

BEFORE_CHARS = 48
AFTER_CHARS = 24
THRESHOLD = 0.5
# Labelled findings per label that the forest is trained on, and words in its dictionary.
TRAIN_FINDINGS = 5000
DICTIONARY_WORDS = 2000

FEATURES = (
    "f_length", "f_transitions", "f_digits", "f_distinct", "f_dictionary",
    "f_test_path", "f_in_path", "f_credential", "f_assigned", "f_harmless", "f_quoted",
    "f_token", "f_reference", "f_placeholder",
)


def findings(docs: DataFrame, path: str = "source") -> DataFrame:
    """``doc_id, text_hash, path, occurrence, candidate, before, after`` for every candidate of every text.

    ``occurrence`` counts a text's candidates from 0. Null and empty texts have none. Rows that repeat a text
    repeat its candidates.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col(path).cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    found = texts.withColumn("_found", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).where(F.size("_found") > 0)

    def around(piece: Column, i: Column) -> Column:
        # A name before the piece may have been a candidate itself.
        end = F.right(F.concat(F.coalesce(F.get("_found", i - 1), F.lit("")), piece), F.lit(BEFORE_CHARS))
        return F.struct(end.alias("end"), F.left(piece, F.lit(AFTER_CHARS)).alias("start"))

    # The text around the candidates: piece i stands before candidate i, piece i + 1 after it.
    cut = found.withColumn("_around", F.transform(F.split("text", CANDIDATE), around))
    parts = F.arrays_zip(F.col("_found").alias("c"), F.col("_around").alias("b"), F.slice("_around", 2, F.size("_around")).alias("a"))
    rows = cut.select("doc_id", "text_hash", "path", F.posexplode(F.slice(parts, 1, F.size("_found"))).alias("occurrence", "_p"))
    return rows.select("doc_id", "text_hash", "path", "occurrence", F.col("_p.c").alias("candidate"), F.col("_p.b.end").alias("before"), F.coalesce("_p.a.start", F.lit("")).alias("after"))


def common_words(docs: DataFrame, words: int = DICTIONARY_WORDS) -> list[str]:
    """The words of three or more letters that stand in most documents, the most frequent first."""
    split = F.array_distinct(F.split(F.lower("text"), "[^a-z]+"))
    counts = docs.select(F.explode(F.filter(split, lambda w: F.length(w) > 2)).alias("word")).groupBy("word").count()
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(words).collect()]


def refers() -> Column:
    """Whether a candidate outside quotes is no value itself, but says where one comes from or that there is none."""
    return F.col("candidate").rlike(REFERENCE) & ~F.col("after").rlike("^[\"']")


def described(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with the numeric columns :data:`FEATURES`."""
    text, length = F.col("candidate"), F.length("candidate").cast("double")
    known = F.split(F.lit(" ".join(dictionary)), " ")
    runs = F.regexp_extract_all(F.lower(text), F.lit("[a-z]{3,}"), F.lit(0))
    covered = F.aggregate(F.filter(runs, lambda w: F.array_contains(known, w)), F.lit(0), lambda n, w: n + F.length(w))
    turns = F.regexp_count(text, F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"))

    def flag(column: Column) -> Column:
        return F.coalesce(column, F.lit(False)).cast("double")

    return found.withColumns({
        "f_length": length,
        "f_transitions": turns / length,
        "f_digits": F.regexp_count(text, F.lit("[0-9]")) / length,
        "f_distinct": F.size(F.array_distinct(F.split(F.lower(text), ""))) / length,
        "f_dictionary": covered / length,
        "f_test_path": flag(F.col("path").rlike(TEST_PATH)),
        "f_in_path": flag(F.col("before").rlike(r"[/\\.]$") | text.contains("/")),
        "f_credential": flag(F.col("before").rlike(CREDENTIAL_NAME)),
        "f_assigned": flag(F.col("before").rlike(ASSIGNED)),
        "f_harmless": flag(F.col("before").rlike(HARMLESS_NAME)),
        "f_quoted": flag(F.col("after").rlike("^[\"']")),
        "f_token": flag(text.rlike(f"^{TOKEN}$")),
        "f_reference": flag(refers()),
        "f_placeholder": flag(text.rlike(PLACEHOLDER)),
    })


def by_rule() -> Column:
    """Whether a candidate is a known token or assigned to the name of a credential."""
    named = F.col("before").rlike(CREDENTIAL_NAME + r"\w*" + ASSIGNED)
    return F.coalesce(F.col("candidate").rlike(f"^{TOKEN}$") | (named & ~refers()), F.lit(False))


def generated(found: DataFrame, dictionary: list[str], sample: int = TRAIN_FINDINGS) -> DataFrame:
    """Findings whose ``label`` is known because they were made: strings set into the surroundings of about ``sample`` of ``found``.

    Random keys are secrets with and without a name before them; passwords made of words, and hexadecimal keys,
    only with one, as many harmless strings look the same. Placeholders are none, whatever name they are assigned to.
    """
    place = bounded_sample(found.withColumn("_all", F.lit(1)), "_all", "candidate", sample)
    seed = F.xxhash64(F.lit("made"), "doc_id", "text_hash", "occurrence")

    def pick(values: list[str] | tuple[str, ...], salt: int) -> Column:
        return F.get(F.split(F.lit("\n".join(values)), "\n"), F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(len(values))).cast("int"))

    digest = F.sha2(seed.cast("string"), 256)
    size = 16 + F.pmod(seed, F.lit(25)).cast("int")
    key = F.substr(F.regexp_replace(F.base64(F.unhex(digest)), "[+/=]", "x"), F.lit(1), size)
    words = dictionary or ["word"]
    password = F.concat(pick(words, 1), F.initcap(pick(words, 2)), F.pmod(seed, F.lit(1000)).cast("string"), pick(["", "!", "#", "$"], 3))
    named = F.concat(F.right("before", F.lit(16)), F.lit(" "), pick(ASSIGNMENTS, 4))
    made = [(key, F.col("before"), 1), (key, named, 1), (F.substr(digest, F.lit(1), size), named, 1), (password, named, 1), (pick(PLACEHOLDERS, 5), named, 0)]
    kinds = F.explode(F.array(*[F.struct(c.alias("candidate"), b.alias("before"), F.lit(float(y)).alias("label")) for c, b, y in made])).alias("_m")
    return place.select("doc_id", "text_hash", "path", "occurrence", "after", kinds).select("doc_id", "text_hash", "path", "occurrence", "_m.candidate", "_m.before", "after", "_m.label")


def first_labels(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Labelled findings for a corpus that nobody has reviewed yet: generated ones, and those of ``found`` by rule.

    By rule alone, a lone key would be harmless and every placeholder a secret. The generated findings teach the
    forest otherwise, and strings that may be lone keys have no label.
    """
    secret = by_rule() & ~F.col("candidate").rlike(PLACEHOLDER)
    ruled = F.when(secret | ~F.col("candidate").rlike(MIXED), secret.cast("double"))
    return found.withColumn("label", ruled).unionByName(generated(found, dictionary))


@dataclass
class SecretModel:
    """A trained forest with its dictionary; ``forest`` is None if all labels were ``only``."""

    dictionary: list[str]
    forest: RandomForestClassificationModel | None
    only: float = 0.0


def train(labelled: DataFrame, dictionary: list[str], per_label: int = TRAIN_FINDINGS) -> SecretModel:
    """A forest trained on at most about ``per_label`` findings of each ``label`` (0 or 1)."""
    drawn = bounded_sample(labelled.where(F.col("label").isin(0, 1)), "label", "candidate", per_label)
    rows = written(described(drawn, dictionary).select("label", *FEATURES), "labelled-findings")
    labels = [r["label"] for r in rows.select("label").distinct().collect()]
    if len(labels) < 2:
        return SecretModel(dictionary, None, labels[0] if labels else 0.0)
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=20, maxDepth=6, seed=5)
    fitted = forest.fit(VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(rows))
    # Read back without its training summary, which holds the session and cannot be sent to tasks.
    path = new_work_dir(rows.sparkSession, "secret-forest")
    fitted.save(path)
    return SecretModel(dictionary, RandomForestClassificationModel.load(path))


def judged(found: DataFrame, model: SecretModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, occurrence, candidate, probability, is_secret, text_hash`` for every finding."""
    rows = described(found, model.dictionary)
    if model.forest is None:
        rows = rows.withColumn("probability", F.lit(model.only))
    else:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(rows)
        rows = model.forest.transform(vectors.drop("probability")).withColumn("probability", vector_to_array("probability")[1])
    return rows.select("doc_id", "occurrence", "candidate", "probability", (F.col("probability") >= threshold).alias("is_secret"), "text_hash")


def scan(docs: DataFrame, path: str = "source", labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate of ``docs`` with the forest's verdict, as :func:`judged` returns it.

    ``labelled`` holds reviewed findings (the columns of :func:`findings` and ``label``);
    without it, the first labels are those of :func:`first_labels`.
    """
    found, words = written(findings(docs, path), "secret-candidates"), common_words(docs)
    model = train(first_labels(found, words) if labelled is None else labelled, words)
    return judged(found, model)


def masked(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` with every confirmed secret in ``text`` replaced by :data:`MASK`.

    A string confirmed once in a document is masked wherever it is a candidate there. Rows are
    matched by id and text together, so those without ``doc_id``, and all copies of a row, are masked too.
    """
    confirmed = verdicts.where("is_secret").groupBy("doc_id", "text_hash").agg(F.collect_set("candidate").alias("secrets"))
    secrets, _ = sized_lookup(written(confirmed, "secrets"))
    # Packed into one column, so that no name of theirs can clash with those of the secrets.
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    joined = rows.join(secrets, same, "left")
    around, found = F.split("row.text", CANDIDATE), F.regexp_extract_all("row.text", F.lit(CANDIDATE), F.lit(0))
    kept = F.transform(found, lambda c: F.when(F.array_contains("secrets", c), F.lit(MASK)).otherwise(c))
    clean = F.array_join(F.zip_with(around, kept, lambda a, c: F.concat(a, F.coalesce(c, F.lit("")))), "")
    text = F.when(F.col("secrets").isNull(), F.col("row.text")).otherwise(clean)
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
