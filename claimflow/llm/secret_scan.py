"""Finding credentials in texts, also those that show only by their company.

Labelled secrets, access key ids and long hexadecimal keys are secrets by
themselves.  A weaker candidate, such as a short labelled password or a bare
forty-character key, is reported only if an access identifier or an endpoint
stands within the same scope of text: an interval join links the parts.
Only built-in expressions run.  Places are code points, ends exclusive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import KEY, join_by_key, text_key

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

# User and password as a URL holds them.
LOGIN = r"""[^\s:/@"'<>]{0,64}:[^\s/@"'<>]{3,128}"""
# Parts that mean something only together.  Labels may end a longer name, as in DB_PASS or dbUser.
# Values of eight characters or more after the labels of ASSIGN are secrets by themselves.
WEAK_SECRET = (
    r"""(?i:pass|pwd|passphrase|credential|private_?key|secret_?access_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}"""
    r"""|(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,7}(?![A-Za-z0-9+/_.=-])"""
    r"""|(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"""
    rf"|(?<=://){LOGIN}(?=@)"
    r"""|(?<=\x20-u\x20|\x20--user\x20)["']?[^\s:"']{1,64}:[^\s"']{3,128}"""
)
IDENTIFIER = (
    r"""(?i:user|username|login|account|client_?id|(?<!secret)(?<!secret_)access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._+-]{3,}"""
    rf"|{ACCESS}"
    r"|\b(?:curl|wget)\b(?=[^\n]{0,200}\x20(?:-u|--user)\x20)"
)
ENDPOINT = (
    r"""(?i:host|hostname|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:/_-]{4,}"""
    rf"""|\b(?:postgres|postgresql|mysql|mongodb|redis|amqp|amqps|ftp|sftp|s3)://(?!{LOGIN}@)[^\s"'<>]+"""
    rf"|://(?={LOGIN}@)"
)
# Parts at most this many code points apart belong to one credential.
SCOPE = 300

KINDS = ["assign", "access", "hex", "linked"]
SPAN = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: int, keep=None, group: int = 0) -> Column:
    """Places of the leftmost non-overlapping matches, in order.

    What lies between matches and the matches themselves add up to each
    place.  ``keep`` decides on each match from its ``group``.
    """
    between = F.split(text, pattern, -1)
    found = F.arrays_zip(
        F.slice(between, F.lit(1), F.size(between) - 1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["before"])
        end = start + F.length(m["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        kept = F.concat(state["spans"], span)
        if keep is not None:
            kept = F.when(keep(m["value"]), kept).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    empty = F.array().cast(SPAN)
    walked = F.aggregate(found, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(empty)


def _looks_random(value: Column) -> Column:
    """A labelled value that is no plain word after a colon, or a mix of digits and letters of both cases."""
    labelled = value.rlike("[:=]") & ~value.rlike(r"^[A-Za-z_]+\x20*:\x20+[A-Za-z]?[a-z]+[.-]*$")
    return labelled | (value.rlike("[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]"))


def plain_secrets(text: Column) -> Column:
    """Secrets that need no company: labelled values of eight characters or more, access and hex keys."""
    return F.sort_array(F.concat(
        _spans(text, ASSIGN, 0, lambda value: F.length(value) >= 8, group=2),
        _spans(text, ACCESS, 1),
        _spans(text, HEX, 2),
    ))


def linked_secrets(documents: DataFrame, key: str, text: str, scope: int = SCOPE) -> DataFrame:
    """Weak secrets with an identifier or endpoint in scope: ``text_key`` columns and ``linked`` spans.

    Parts meet in stretches of ``scope`` code points, so a join group never
    outgrows a stretch, however long the text or often its parts.  A part
    lies in every stretch from its start to its end.
    """
    body = F.col("_text")
    parts = (
        documents.select(*text_key(key, text), F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .where(body.rlike(WEAK_SECRET))
        .where(body.rlike(f"{IDENTIFIER}|{ENDPOINT}"))
        .select(
            *KEY,
            _spans(body, WEAK_SECRET, 3, _looks_random).alias("secrets"),
            F.concat(_spans(body, IDENTIFIER, 0), _spans(body, ENDPOINT, 0)).alias("partners"),
        )
    )
    first, last = F.floor(F.col("part.start") / scope), F.floor(F.col("part.end") / scope)
    secrets = parts.select(*KEY, F.explode("secrets").alias("part")).distinct().select(
        *KEY, "part", F.explode(F.sequence(first, last)).alias("stretch")
    )
    partners = parts.select(*KEY, F.explode("partners").alias("part")).select(
        *[F.col(c).alias(f"{c}_p") for c in KEY],
        F.col("part.start").alias("from"),
        F.col("part.end").alias("to"),
        F.explode(F.sequence(first - 1, last + 1)).alias("near"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"{c}_p")) for c in KEY]
    apart = F.greatest(F.col("from") - F.col("part.end"), F.col("part.start") - F.col("to"))
    linked = secrets.join(
        partners, same[0] & same[1] & same[2] & (F.col("stretch") == F.col("near")) & apart.between(0, scope), "left_semi"
    )
    return linked.groupBy(*KEY).agg(F.sort_array(F.collect_set("part")).alias("linked"))


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``documents`` plus ``secrets`` and ``linked_secrets``, arrays of spans.

    ``kind`` is an index into ``KINDS``.  A linked secret that overlaps a plain
    one is left out.  Columns of these names that the input already has are
    replaced.  A NULL text counts as empty.
    """
    kept = [f"`{c}`" for c in documents.columns if c not in ("secrets", "linked_secrets")]
    plain = plain_secrets(F.coalesce(F.col(text), F.lit(""))).alias("secrets")
    rows = documents.select(*kept, *text_key(key, text), plain)
    joined = join_by_key(rows, linked_secrets(documents, key, text))
    alone = F.filter(
        F.coalesce("linked", F.array().cast(SPAN)),
        lambda w: ~F.exists("secrets", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])),
    )
    return joined.select(*kept, "secrets", alone.alias("linked_secrets"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    def step(state: Column, s: Column) -> Column:
        new = s["start"] >= state["at"]
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(new, F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"]).alias("out"),
        )

    rest = F.aggregate(
        F.sort_array(spans), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def without_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with every plain and linked secret in the text replaced by a mark."""
    found = find_secrets(documents, key, text)
    clean = redact(F.col(text), F.concat("secrets", "linked_secrets"))
    return found.select(*[clean.alias(text) if c == text else f"`{c}`" for c in documents.columns])


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in order of start and kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ","
    )
