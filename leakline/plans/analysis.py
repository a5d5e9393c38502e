"""One corpus analysed under one or more policies.

``CorpusAudit`` wires the operators together and persists the
intermediates that several results share: the parsed files (the only
Python stage), the visible statements, their references and the read to
write links.  Everything downstream is keyed by the analysis unit
(``file_id`` for a snapshot, ``change_id`` for versions in a change feed)
and by ``policy_id``, so any number of policies run over one extraction
and one propagation loop.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakline.operators import extract, findings, flow, matching, statements
from leakline.session import fresh_folder
from leakline.sources.tables import routed

_KEEP = StorageLevel.MEMORY_AND_DISK

#: Tables read only once by jobs that use nothing but the findings, and those that use them once only.
ON_THE_WAY = ("links", "taint")
FINDINGS_ONCE = (*ON_THE_WAY, "findings")


class CorpusAudit:
    """Analysis of ``files`` under the policies in ``rules``.

    ``files`` needs the unit ``key``, ``path`` and raw ``content``; other
    columns are carried into verdicts.  ``rules`` is a ``policy_rules``
    table (already restricted to the policies wanted).  ``parsed`` is an
    optional stored fact table for the same files, which skips parsing.
    ``small_rules`` says whether ``rules`` is already a checked-small local
    table; when not given, the rules are counted and materialised here.
    ``read_once`` names tables that the job at hand reads only once: these
    are passed on as they are made instead of being kept on the executors.
    """

    def __init__(self, files: DataFrame, rules: DataFrame, key: str = "file_id",
                 parsed: DataFrame | None = None, small_rules: bool | None = None,
                 read_once: tuple[str, ...] = ()):
        self.key = key
        self.read_once = read_once
        self.files = routed(files)
        if small_rules is None:
            self.rules, self.small_rules = matching.materialise_rules(rules)
        else:
            self.rules, self.small_rules = rules, small_rules
        self._stored = parsed

    def _kept(self, name: str, table: DataFrame) -> DataFrame:
        return table if name in self.read_once else table.persist(_KEEP)

    # -- policy-free facts -------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        """One row per file: its statements, or why it has none.

        Taken from a stored fact table when one was given.  Otherwise the
        files are parsed once and the facts written to a fresh folder in
        the shared work area, then read back: every consumer reads the
        stored table, a lost executor never forces a re-parse, and the
        plans built on the facts stay small."""
        if self._stored is not None:
            return self._stored
        spark = self.files.sparkSession
        folder = fresh_folder(spark, "facts")
        extract.parse_files(self.files, self.key).write.parquet(folder)
        return spark.read.parquet(folder)

    @cached_property
    def stmts(self) -> DataFrame:
        return extract.statement_facts(self.parsed, self.key)

    def facts(self, *fields: str) -> DataFrame:
        """``stmts`` with the named fields only, which is faster to read."""
        return extract.statement_facts(self.parsed, self.key, fields)

    @cached_property
    def errors(self) -> DataFrame:
        return extract.quarantine_errors(self.parsed, self.key)

    @cached_property
    def analysed(self) -> DataFrame:
        """Files that parsed: ``key, path, lang``."""
        return extract.analysed_files(self.parsed, self.key)

    @cached_property
    def visible(self) -> DataFrame:
        """Statements that the analysis visits, without their references,
        which ``refs`` keeps in flat form."""
        return self._kept("visible", statements.visible_statements(
            self.facts("seq", "line", "kind", "blocks", "callee", "targets")))

    @property
    def all_refs(self) -> DataFrame:
        """Every reference in visible statements."""
        return statements.references(statements.visible_statements(self.facts("seq", "blocks", "refs")), self.key)

    @cached_property
    def refs(self) -> DataFrame:
        """References whose value can reach their statement, with the
        policies that mask them.  Only these matter to data flow."""
        carrying = self.all_refs.where("carrying").withColumn("carrying", F.lit(True))  # known now, so not worked out again
        return self._kept("refs", matching.with_masks(carrying, self.rules, self.small_rules))

    @cached_property
    def defs(self) -> DataFrame:
        return statements.variable_definitions(self.visible, self.key)

    @cached_property
    def reads(self) -> DataFrame:
        return statements.carrying_reads(self.visible, self.refs, self.key)

    @cached_property
    def links(self) -> DataFrame:
        return self._kept("links", flow.reaching_links(self.reads, self.defs, self.key))

    # -- policy-dependent ----------------------------------------------------
    @cached_property
    def masked(self) -> DataFrame:
        return self._kept("masked", matching.masked_references(self.refs, self.rules, self.key, self.small_rules))

    @cached_property
    def flows(self) -> DataFrame:
        """Edges for propagation.  Several reads may stand behind one edge;
        propagation takes them singly, so they need not be grouped first."""
        return flow.masked_links(self.links, self.masked, self.key)

    @cached_property
    def edges(self) -> DataFrame:
        return flow.policy_edges(self.links, self.masked, self.key)

    @cached_property
    def seeds(self) -> DataFrame:
        return matching.tag_sources(self.refs, self.rules, self.masked, self.key, self.small_rules)

    @cached_property
    def taint(self) -> DataFrame:
        """``policy_id, key, seq, tag, hops`` for every tainted statement."""
        return self._kept("taint", flow.propagate(self.seeds, self.flows, self.key))

    @cached_property
    def sinks(self) -> DataFrame:
        return matching.classify_sinks(self.visible, self.rules, self.key, self.small_rules)

    @cached_property
    def findings(self) -> DataFrame:
        return self._kept("findings", findings.detect_leaks(self.sinks, self.taint, self.key))

    def findings_of(self, policy_id: str) -> DataFrame:
        return self.findings.filter(F.col("policy_id") == policy_id).drop("policy_id")

    def release(self) -> None:
        """Gives back the tables that this analysis keeps on the executors.
        What needs them later is computed anew."""
        for name in ("visible", "refs", "links", "masked", "taint", "findings"):
            if name in self.__dict__:
                self.__dict__.pop(name).unpersist()

    def verdicts_of(self, policy_id: str, columns=("path",)) -> DataFrame:
        units = self.files.select(self.key, *columns)
        return findings.file_verdicts(units, self.findings_of(policy_id), self.errors, self.key)
