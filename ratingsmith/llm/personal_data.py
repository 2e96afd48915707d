"""Personal data in text: strict patterns, and a boosted-tree classifier for looser candidates.

E-mail addresses, IP addresses, payment cards and international phone numbers
that follow their format are always found.  High-recall generators propose
further spans, such as phone numbers without a country code or addresses with
a spelled-out "at".  Gradient-boosted trees judge them by format and context,
and a threshold calibrated on held-back examples selects what is added.

Spans are found with built-in functions only: the trained trees are compiled
into one column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.expressions import let
from ratingsmith.llm.tables import read_corpus_table

KINDS = ("email", "ip", "card", "phone")
# Possessive runs and look-behinds keep the search linear on long runs without changing what matches.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
CANDIDATES = {
    "email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,64}\x20?(?:\(at\)|\[at\]|\{at\}|@)\x20?[A-Za-z0-9-]{2,63}\x20?(?:\(dot\)|\[dot\]|\.)\x20?[A-Za-z]{2,12}\b",
    "phone": r"(?<![A-Za-z0-9.+-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[\x20./-]{1,2}[0-9]{2,8}){1,5}(?![A-Za-z0-9])",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\x20?(?:\[\.\]|\(\.\)|\[dot\]|\(dot\))\x20?[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20._/-]{1,3}[0-9]{4}){3}(?![0-9])",
}
CONTEXT_CHARS = 24
# Matches whose places are summed up together.
RUN = 256
PERSONAL_CONTEXT = r"(?i)\b(?:tel|phone|call|mobile|cell|fax|whatsapp|contact|mail|reach|write|anruf|telefon|appelez|llame)\b"
OTHER_CONTEXT = r"(?i)\b(?:version|page|pages|isbn|section|chapter|row|item|order|invoice|dated?|year|between|approx|score|build)\b"
FEATURES = ("digits", "groups", "longest", "spaces", "dots", "slashes", "brackets", "letters", "spelled_at", "personal", "other")

# Invented examples for the classifier: '#' stands for a digit. First personal data, then lookalikes.
PERSONAL_FORMS = ["(###) ###-####", "###-###-####", "0## ### ####", "0#### ######", "0#-##-##-##-##", "### ### ####",
                  "name.##(at)mail.example", "first.last [at] site.example", "user## (at) host.example",
                  "1##[.]##[.]#[.]1##", "##(dot)1##(dot)##(dot)#", "1# [.] # [.] # [.] ##",
                  "####  ####  ####  ####", "####.####.####.####", "#### - #### - #### - ####"]
OTHER_FORMS = ["20##-##-##", "##.##.20##", "##/##/20##", "#### ####", "19##-20##", "##.## ##.##", "### ####", "20## 20## 20##",
               "## ## ##", "##-##", "###.###.###", "log @ home.page", "## ### ###", "##.##"]
PERSONAL_WORDS = ["call ", "phone: ", "tel. ", "contact ", "mobile ", "", "or ", "the "]
OTHER_WORDS = ["version ", "page ", "between ", "order ", "dated ", "", "of ", "the "]
EXAMPLES = 6000
PRECISION = 0.98


def _luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(i % 2 == 1, F.when(doubled > 9, doubled - 9).otherwise(doubled)).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _part_fits(part: Column) -> Column:
    short = F.regexp_replace(part, "^0+", "")
    return (F.length(short) < 3) | ((F.length(short) == 3) & (short <= "255"))


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m, r"\."), _part_fits),
    "card": lambda m: F.length(_digits(m)).between(14, 19) & _luhn(_digits(m)),
    "phone": lambda m: F.length(_digits(m)).between(10, 15),
}


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, rank, end, value), in code points; ``rank`` orders the kinds."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def place(found_: Column, between_: Column) -> Column:
        lengths = F.transform(found_, lambda value, i: F.char_length(value) + F.char_length(F.get(between_, i)))

        def ends(lengths_: Column) -> Column:
            # Running sums by runs of matches, so that the work hardly outgrows the number of matches.
            def total(run: Column, count: Column | int) -> Column:
                return F.aggregate(F.slice(lengths_, run * RUN + 1, count), F.lit(0), lambda n, x: n + x)
            runs = F.sequence(F.lit(0), F.floor((F.size(lengths_) - 1) / RUN).cast("int"))
            before = F.aggregate(runs, F.array(F.lit(0)), lambda done, run: F.concat(done, F.array(F.element_at(done, -1) + total(run, RUN))))
            return let(before, lambda before_: F.transform(lengths_, lambda x, i: F.get(
                before_, F.floor(i / RUN).cast("int")) + total(F.floor(i / RUN).cast("int"), i % RUN + 1)))

        return let(let(lengths, ends), lambda ends_: F.transform(found_, lambda value, i: F.struct(
            (F.get(ends_, i) - F.char_length(value)).alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
            F.get(ends_, i).alias("end"), value.alias("value"))))

    placed = let(found, lambda f: F.when(F.size(f) > 0, let(between, lambda b: place(f, b))).otherwise(_no_spans()))
    needed = NEEDS[kind] if pattern == PATTERNS[kind] else None
    return F.when(F.contains(text, F.lit(needed)), placed).otherwise(_no_spans()) if needed else placed


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>")


def strict_spans(text: Column) -> Column:
    """All spans in a valid format, by start and kind."""
    def valid(kind: str) -> Column:
        return F.filter(matches(text, kind, PATTERNS[kind]), lambda s: VALID[kind](s["value"]))
    return F.sort_array(F.concat(*map(valid, KINDS)))


def _features(value: Column, before: Column) -> dict[str, Column]:
    """Format and context of one candidate."""
    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")

    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, pattern, ""))
    return {
        "digits": F.length(_digits(value)), "groups": F.size(groups),
        "longest": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
        "spaces": count("[^ ]"), "dots": count("[^.]"), "slashes": count("[^/]"), "brackets": count("[^()\\[\\]]"),
        "letters": count("[^A-Za-z]"), "spelled_at": value.rlike(r"[(\[{]at[)\]}]").cast("int"),
        "personal": before.rlike(PERSONAL_CONTEXT).cast("int"), "other": before.rlike(OTHER_CONTEXT).cast("int"),
    }


def _examples(spark: SparkSession) -> DataFrame:
    """Labelled candidates written out from the invented forms, with pseudo-random digits and context."""
    def pick(salt: str, of: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(of)).cast("int")
    label = pick("label", 2)

    def choose(salt: str, yes: list[str], no: list[str]) -> Column:
        return F.when(label == 1, F.get(F.array(*map(F.lit, yes)), pick(salt, len(yes)))).otherwise(
            F.get(F.array(*map(F.lit, no)), pick(salt, len(no))))
    form = choose("form", PERSONAL_FORMS, OTHER_FORMS)
    filled = F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), lambda i: F.when(
        F.substring(form, i, F.lit(1)) == "#", F.pmod(F.xxhash64("id", i), F.lit(10)).cast("string")).otherwise(F.substring(form, i, F.lit(1)))), "")
    made = spark.range(EXAMPLES).select("id", label.cast("double").alias("label"), filled.alias("value"),
                                        choose("word", PERSONAL_WORDS, OTHER_WORDS).alias("before"))
    return made.select("id", "label", *[c.cast("double").alias(k) for k, c in _features(F.col("value"), F.col("before")).items()])


def _compile(node, features: dict[str, Column]) -> Column:
    """A tree of the trained model as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[FEATURES[split.featureIndex()]] <= float(split.threshold()), _compile(node.leftChild(), features)).otherwise(
        _compile(node.rightChild(), features))


def train(spark: SparkSession, trees: int = 10) -> tuple[GBTClassificationModel, float]:
    """Boosted trees, and the lowest score at which ``PRECISION`` of the held-back examples are personal data."""
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(_examples(spark)).select("id", "label", "features").cache()
    model = GBTClassifier(maxIter=trees, maxDepth=4, seed=5).fit(rows.where("id % 4 <> 0"))
    scored = model.transform(rows.where("id % 4 = 0")).select("label", F.round(vector_to_array("probability")[1], 2).alias("score"))
    # At most 101 rounded scores.
    counts = scored.groupBy("score").agg(F.sum("label").alias("right"), F.count("*").alias("all")).orderBy(F.desc("score")).collect()
    rows.unpersist()
    threshold, right, total = 1.0, 0.0, 0
    for r in counts:
        right, total = right + r["right"], total + r["all"]
        if right / total >= PRECISION:
            threshold = r["score"]
    return model, max(threshold, 0.5)


def classified_spans(text: Column, model: GBTClassificationModel, threshold: float) -> Column:
    """Candidate spans that the boosted trees take for personal data."""
    trees = [(weight, tree._java_obj.rootNode()) for weight, tree in zip(model.treeWeights, model.trees)]

    def personal(span: Column) -> Column:
        start = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substring(text, start + 1, span["start"] - start)
        packed = F.struct(*[c.cast("double").alias(k) for k, c in _features(span["value"], before).items()])

        def score(f: Column) -> Column:
            margin = F.lit(0.0)
            for weight, root in trees:
                margin = margin + F.lit(float(weight)) * _compile(root, {k: f[k] for k in FEATURES})
            return 1 / (1 + F.exp(-2 * margin)) >= threshold
        return let(packed, score)
    # Written loosely, addresses and card numbers still have to be valid ones, and no phone number is as long as a card's.
    possible = VALID | {"phone": lambda m: F.length(_digits(m)) <= 15}

    def proposed(kind: str, pattern: str) -> Column:
        plain = {"ip": lambda m: F.regexp_replace(m, "[^0-9]+", ".")}.get(kind, lambda m: m)
        return F.filter(matches(text, kind, pattern), lambda s: possible[kind](plain(s["value"])))
    return F.concat(*[F.filter(proposed(k, p), personal) for k, p in CANDIDATES.items()])


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``strict`` spans and ``spans`` with what the classifier adds, for every row.

    A classified span is added only where it touches no strict one.  Null and
    empty texts have no spans.
    """
    model, threshold = train(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    strict = texts.select("doc_id", "text", strict_spans(F.col("text")).alias("strict"))
    added = F.filter(classified_spans(F.col("text"), model, threshold), lambda s: ~F.exists(
        "strict", lambda x: (x["start"] < s["end"]) & (s["start"] < x["end"])))
    return strict.select("doc_id", "text", "strict", F.sort_array(F.concat("strict", added)).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with every span replaced by its kind in square brackets."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def step(done: Column, s: Column) -> Column:
        kept = F.substring(F.col("text"), done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.struct(F.concat(done["text"], kept, F.when(s["start"] >= done["at"], F.get(names, s["rank"])).otherwise("")).alias("text"),
                        F.greatest(done["at"], s["end"]).alias("at"))
    cut = F.aggregate("spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), step,
                      lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return find_personal_data(docs).select("doc_id", cut.alias("text"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every stored document, with its places in code points."""
    found = find_personal_data(read_corpus_table(spark, data_dir, "documents"))

    def count(rank: int) -> Column:
        return F.size(F.filter("strict", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{KINDS[rank]}")
    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(_listed(F.col("strict")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
