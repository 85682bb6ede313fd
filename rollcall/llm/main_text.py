"""Extract a page's main text as its maximum-scoring span of words and tags (Pasternack and Roth, 2009).

Given the probability ``p`` that a kind of token belongs to the main text, a word scores ``-log(1 - p)`` (positive)
and a tag scores ``log(p)`` (negative). The probabilities are learned from pages that mark their main text with
``<article>`` or ``<main>``. Each training page is counted twice: once as is, and once with its landmarks ignored, to
learn the weights for pages without landmarks.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from rollcall.llm.batches import map_values, ensure_min_parallelism, utf8_bytes
from rollcall.llm.html_tokens import (
    BLOCKS,
    CONTAINERS,
    TokenSpan,
    Landmark,
    Token,
    tokenize,
)

MAX_TRAINING_PAGES = 20_000

# Token regions: INSIDE or OUTSIDE the page's landmark. On pages without a landmark, CORE is the container with the
# most words and RIM is everything else.
INSIDE = "inside"
OUTSIDE = "outside"
CORE = "core"
RIM = "rim"

# Word count multiplier for containers with a headline, applied when selecting the core container.
_HEADLINE_FACTOR = 5

# Weight of each token kind's prior, as a pseudocount of tokens.
_PRIOR_TOKENS = 20
# Pages without landmarks differ from the training pages, so their regions keep a higher minimum prior weight.
_MIN_PRIOR_FRACTION = {INSIDE: 0.01, OUTSIDE: 0.01, CORE: 0.1, RIM: 0.1}


@dataclass(frozen=True)
class ExtractionModel:
    """Main-text and total token counts from labelled pages, keyed by region and token kind."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def weight(self, region: str, kind: str) -> float:
        main_count, total_count = self.counts.get((region, kind), (0, 0))
        prior_weight = max(
            _PRIOR_TOKENS / (total_count + _PRIOR_TOKENS), _MIN_PRIOR_FRACTION[region]
        )
        prob = prior_weight * _prior(region, kind) + (
            1 - prior_weight
        ) * main_count / max(1, total_count)
        return math.log(prob) if kind.startswith("<") else -math.log1p(-prob)


def train_extractor(
    pages: DataFrame, *, html_column: str = "html", max_pages: int = MAX_TRAINING_PAGES
) -> ExtractionModel:
    """Sample about ``max_pages`` pages by HTML hash and count the tokens of the labelled ones.

    There are on the order of a hundred token kinds regardless of the input, so the collected counts stay small. If no
    page is labelled, the model falls back to its priors.
    """
    fraction = min(1.0, max_pages / max(1, pages.count()))
    is_sampled = pmod(xxhash64("page"), lit(2**40)) < fraction * 2**40
    sample_df = ensure_min_parallelism(
        pages.select(utf8_bytes(html_column).alias("page")).filter(is_sampled)
    )
    counts_df = sample_df.mapInArrow(
        _count_tokens, "place string, kind string, in_main bigint, seen bigint"
    )
    totals = counts_df.groupBy("place", "kind").sum("in_main", "seen").collect()
    return ExtractionModel(
        {
            (region, kind): (main_count, total)
            for region, kind, main_count, total in totals
        }
    )


def extract_main_text(
    pages: DataFrame,
    model: ExtractionModel,
    *,
    html_column: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the ``keep`` columns with the main ``text`` extracted from each full page.

    The main text consists of the blocks that overlap the highest-scoring token span, excluding embedded boilerplate
    such as ads, forms and comments. Character references are decoded, whitespace within a block is collapsed, and
    blocks are joined with newlines; ``<br>`` ends a block. Ties resolve to the first span.

    Null, empty and boilerplate-only pages produce an empty string. Duplicate rows are preserved, other columns are
    ignored, and empty input gives empty output. No shuffle is required.
    """

    def extract_batch(chunk: pa.Array) -> list[list[str]]:
        weights = _WeightCache(model)
        return [
            [_extract_page_text(_Page(page), weights) for page in chunk.to_pylist()]
        ]

    return map_values(
        pages, utf8_bytes(html_column), extract_batch, "text string", keep
    )


def find_max_score_span(scores: Sequence[float]) -> range:
    """Return the first span with the maximum sum (Kadane's algorithm), or an empty range if no score is positive."""
    best_span = range(0)
    best_total = 0.0
    start = 0
    total = 0.0
    for i, score in enumerate(scores):
        if total <= 0:
            start, total = i, 0.0
        total += score
        if total > best_total:
            best_span, best_total = range(start, i + 1), total
    return best_span


class _Page:
    """A tokenized HTML page.

    ``furniture`` flags boilerplate tokens, ``landmark`` is the strongest qualifying landmark, and ``places`` holds
    each token's region.
    """

    def __init__(self, page: bytes) -> None:
        self.tokens = tokenize(page.decode("utf-8-sig", errors="replace"))
        self.furniture = self._find_furniture()
        self.landmark = self._find_landmark()
        regions = [
            INSIDE if token.scope.landmark >= self.landmark else OUTSIDE
            for token in self.tokens
        ]
        self.places = regions if self.landmark else self.places_without_landmark()

    def places_without_landmark(self) -> list[str]:
        """Assign each token to ``CORE`` or ``RIM``, ignoring landmarks.

        The core is the container that directly holds the most plain-text words, with a boost for having a headline.
        """
        body_tokens = [
            token for token in self._plain_text() if token.scope.block != "h1"
        ]
        h1_containers = {
            token.scope.box for token in self._plain_text() if token.scope.block == "h1"
        }
        word_counts = Counter({TokenSpan(0): 0})
        for token in body_tokens:
            word_counts[token.scope.box] += token.words * (
                _HEADLINE_FACTOR if token.scope.box in h1_containers else 1
            )
        ((container, _),) = word_counts.most_common(1)
        core_span = range(container.start, container.end or len(self.tokens))
        return [CORE if i in core_span else RIM for i in range(len(self.tokens))]

    def _plain_text(self) -> Iterator[Token]:
        texts = (
            token
            for token, is_boilerplate in zip(self.tokens, self.furniture)
            if token.words and not is_boilerplate
        )
        return (token for token in texts if not token.scope.in_link)

    def _find_furniture(self) -> list[bool]:
        """Flag boilerplate tokens.

        An element that contains most of the paragraph text plus a headline or ``<main>`` is treated as a page wrapper
        rather than boilerplate, regardless of its name, unless it is a ``<header>``.
        """
        cum_words = [
            0,
            *accumulate(
                token.words * (token.scope.block == "p") for token in self.tokens
            ),
        ]
        cum_markers = [
            0,
            *accumulate(token.tag in ("h1", "main") for token in self.tokens),
        ]

        def is_boilerplate(element: TokenSpan | None) -> bool:
            if element is None:
                return False
            start = element.start
            end = element.end or len(self.tokens)
            is_wrapper = (
                cum_markers[end - 1] > cum_markers[start]
                and cum_words[end] - cum_words[start] > cum_words[-1] / 2
            )
            return not is_wrapper or self.tokens[start].tag == "header"

        flags = {
            element: is_boilerplate(element)
            for element in {token.scope.furniture for token in self.tokens}
        }
        return [
            flags[token.scope.furniture] and not _is_headline(token)
            for token in self.tokens
        ]

    def _find_landmark(self) -> Landmark:
        """Return the strongest landmark that contains the headline or a large enough fraction of the plain-text words.

        Markup alone is not enough, because teasers also use ``<article>``.
        """
        word_counts = Counter()
        h1_landmark = Landmark.NONE
        for token in self._plain_text():
            word_counts[token.scope.landmark] += token.words
            if token.scope.block == "h1" and token.scope.landmark >= Landmark.MAIN:
                h1_landmark = max(h1_landmark, token.scope.landmark)
        cum_words = 0
        for landmark in sorted(word_counts, reverse=True):
            cum_words += word_counts[landmark]
            if landmark == h1_landmark or cum_words >= word_counts.total() * (
                0.25 if landmark >= Landmark.MAIN else 0.5
            ):
                return landmark
        return Landmark.NONE


class _WeightCache(dict):
    def __init__(self, model: ExtractionModel) -> None:
        self.model = model

    def __missing__(self, feature: tuple[str, str]) -> float:
        return self.setdefault(feature, self.model.weight(*feature))


def _is_headline(token: Token) -> bool:
    """Check whether a token is in an article's headline, which is kept even though its header is boilerplate."""
    return token.scope.block == "h1" and token.scope.landmark >= Landmark.STORY_CLASS


def _token_kind(token: Token) -> str:
    """Classify a tag by its name, and a text token by its enclosing elements and word count."""
    if token.tag:
        return f"<{token.tag if token.tag in BLOCKS or token.tag == 'a' else 'inline'}>"
    length = "short" if token.words < 8 else "medium" if token.words < 32 else "long"
    return f"{'link' if token.scope.in_link else length} {token.scope.block}"


def _prior(region: str, kind: str) -> float:
    if region == INSIDE:
        return 0.99
    if kind.endswith(("h1", "h1>")) and not kind.startswith("link"):
        return 0.9
    if region == OUTSIDE:
        return 0.01
    if kind.startswith("<"):
        return 0.6 if kind[1:-1] not in CONTAINERS else 0.5 if region == CORE else 0.05
    return 0.8 if region == CORE and not kind.startswith("link") else 0.1


def _extract_page_text(page: _Page, weights: _WeightCache) -> str:
    """Return the text of the highest-scoring span, expanded to block boundaries.

    Boilerplate is never output, so its tokens score 0. Only its opening tag is penalized, whatever the element's size.
    """
    tokens = page.tokens
    scores = [
        (
            0.0
            if is_boilerplate and token.scope.furniture.start != i
            else weights[region, _token_kind(token)] * _token_size(token)
        )
        for i, (token, region, is_boilerplate) in enumerate(
            zip(tokens, page.places, page.furniture)
        )
    ]
    span = find_max_score_span(scores)
    start, stop = span.start, span.stop
    while span and start > 0 and tokens[start - 1].tag not in BLOCKS:
        start -= 1
    while span and stop < len(tokens) and tokens[stop].tag not in BLOCKS:
        stop += 1
    blocks = groupby(range(start, stop), lambda i: tokens[i].tag in BLOCKS)
    texts = (
        "".join(tokens[i].text for i in block if not page.furniture[i])
        for _, block in blocks
    )
    return "\n".join(filter(None, (" ".join(text.split()) for text in texts)))


def _token_size(token: Token) -> int:
    return 1 if token.tag else token.words


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    main_counts, total_counts = Counter(), Counter()
    for page in (_Page(page.as_py()) for batch in batches for page in batch["page"]):
        if page.landmark < Landmark.MAIN:
            continue
        annotated_tokens = zip(
            page.tokens, page.places, page.places_without_landmark(), page.furniture
        )
        for token, region, fallback_region, is_boilerplate in annotated_tokens:
            kind = _token_kind(token)
            size = _token_size(token)
            is_inside = region == INSIDE
            total_counts[fallback_region, kind] += size
            main_counts[fallback_region, kind] += size * (
                is_inside and not is_boilerplate
            )
            total_counts[region, kind] += size
            main_counts[region, kind] += size * is_inside
    if total_counts:
        columns = [
            *zip(*total_counts),
            [main_counts[feature] for feature in total_counts],
            list(total_counts.values()),
        ]
        yield pa.record_batch(
            [pa.array(column) for column in columns],
            names=["place", "kind", "in_main", "seen"],
        )
