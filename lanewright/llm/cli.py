"""Command-line entry points for the corpus operators, intended to be chained by a scheduler.

Each command reads the ``source`` table, by catalog name or path, and overwrites the table at ``output``.
"""

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from lanewright.llm import bpe, packing, toxicity
from lanewright.llm.embedding_dedup import find_near_duplicate_vectors
from lanewright.llm.jaccard_join import drop_near_duplicates
from lanewright.llm.language_id import LanguageModel, keep_languages
from lanewright.llm.pii import Tagger, redact_personal_data
from lanewright.llm.pii_examples import build_default_examples
from lanewright.llm.sharding import write_shards
from lanewright.llm.top_k import top_k_search
from lanewright.llm.url_filter import judge_urls
from lanewright.session import create_session
from lanewright.sources.tables import read_table, write_table

EXIT_REJECTED = 1


def _filter_languages(docs: DataFrame, args: Namespace) -> None:
    """Filter documents by language, using a model trained on a table of examples with a lang column."""
    model = LanguageModel.fit(read_table(docs.sparkSession, args.examples))
    if unknown := set(args.languages or ()) - set(model.languages):
        raise ValueError(f"The examples hold no text in {', '.join(sorted(unknown))}.")
    write_table(
        keep_languages(docs, model, args.languages, args.min_score), args.output
    )


def _drop_toxic(docs: DataFrame, args: Namespace) -> None:
    """Drop toxic documents, using a classifier trained on a labelled subset."""
    model = toxicity.ToxicityModel.fit(docs, read_table(docs.sparkSession, args.labels))
    write_table(toxicity.drop_toxic(docs, model, args.threshold), args.output)


def _deduplicate(docs: DataFrame, args: Namespace) -> None:
    """Keep one document from each group of near-duplicates."""
    write_table(drop_near_duplicates(docs, args.width, args.threshold), args.output)


def _redact(docs: DataFrame, args: Namespace) -> None:
    """Replace PII with placeholders such as <EMAIL>."""
    examples = (
        read_table(docs.sparkSession, args.examples)
        if args.examples
        else build_default_examples(docs)
    )
    write_table(
        redact_personal_data(
            docs, Tagger.fit(examples), length_column=args.length_column
        ),
        args.output,
    )


def _encode(docs: DataFrame, args: Namespace) -> None:
    """Tokenize each document and add its token ids."""
    write_table(bpe.encode(docs, bpe.Vocabulary.load(args.tokenizer)), args.output)


def _pack(docs: DataFrame, args: Namespace) -> None:
    """Encode the documents and pack them into training sequences, padded with the end token."""
    chunks = packing.pack_documents(
        docs, bpe.Vocabulary.load(args.tokenizer), args.end_id, args.capacity
    )
    write_table(
        packing.assemble_sequences(chunks, args.end_id, args.capacity), args.output
    )


def _shard(rows: DataFrame, args: Namespace) -> None:
    """Write one directory per shard, assigning rows so that few move when shards are added later."""
    write_shards(rows, args.output, args.shards, args.key)


def _classify_urls(pages: DataFrame, args: Namespace) -> None:
    """Allow or block each page according to a rules table, following redirects and canonical links."""
    redirects = (
        read_table(pages.sparkSession, args.redirects) if args.redirects else None
    )
    write_table(
        judge_urls(pages, read_table(pages.sparkSession, args.rules), redirects),
        args.output,
    )


def _group_embeddings(embeddings: DataFrame, args: Namespace) -> None:
    """Group near-duplicate embeddings and flag the one to keep in each group."""
    write_table(
        find_near_duplicate_vectors(embeddings, args.threshold, args.recall),
        args.output,
    )


def _search(embeddings: DataFrame, args: Namespace) -> None:
    """Find the top-k embeddings by inner product for each vector in a query table."""
    queries = read_table(embeddings.sparkSession, args.queries)
    write_table(top_k_search(queries, embeddings, args.k, args.skip_own), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanewright.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[DataFrame, Namespace], None], *inputs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in ("source", *inputs, "output"):
            subparser.add_argument(argument)
        return subparser

    languages = add_command("keep-languages", _filter_languages, "examples")
    languages.add_argument(
        "--languages", nargs="+", help="by default all that the examples have"
    )
    languages.add_argument("--min-score", type=float, default=0.5)
    add_command("drop-toxic", _drop_toxic, "labels").add_argument(
        "--threshold", type=float, default=toxicity.THRESHOLD
    )
    deduplicate = add_command("deduplicate", _deduplicate)
    deduplicate.add_argument("--width", type=int, default=5, help="words in a shingle")
    deduplicate.add_argument(
        "--threshold",
        type=float,
        default=0.8,
        help="the least Jaccard similarity of a link",
    )
    redact = add_command("redact", _redact)
    redact.add_argument(
        "--examples",
        help="a table of text and spans to learn from, in place of the starter examples",
    )
    redact.add_argument(
        "--length-column", help="a column of text lengths to keep up to date"
    )
    add_command("encode", _encode, "tokenizer")
    pack = add_command("pack", _pack, "tokenizer")
    pack.add_argument(
        "--end-id", type=int, required=True, help="the token that ends a document"
    )
    pack.add_argument("--capacity", type=int, default=packing.SEQUENCE_LENGTH)
    shard = add_command("shard", _shard)
    shard.add_argument("--shards", type=int, required=True)
    shard.add_argument("--key", default="doc_id")
    add_command("judge-urls", _classify_urls, "rules").add_argument(
        "--redirects", help="a table of source and target URLs"
    )
    vectors = add_command("group-vectors", _group_embeddings)
    vectors.add_argument(
        "--threshold", type=float, default=0.95, help="the least cosine of a link"
    )
    vectors.add_argument("--recall", type=float, default=0.98)
    search = add_command("search", _search, "queries")
    search.add_argument("-k", type=int, default=5)
    search.add_argument(
        "--skip-own",
        action="store_true",
        help="never find the row with the query's own id",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    spark = create_session()
    try:
        source = read_table(spark, args.source)
        args.run(source, args)
    except (ValueError, AnalysisException, FileNotFoundError) as error:
        print(f"lanewright.llm: {error}", file=sys.stderr)
        return EXIT_REJECTED
    print(
        f"{source.count()} rows read, {read_table(spark, f'{args.output}/').count()} written"
    )
    return 0
