"""Shared inputs of one report run, built once and reused by every feature."""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.config import ReportRequest
from duesight.operators import attempts as at
from duesight.operators import responses as rs
from duesight.operators.cohort import account_cohort
from duesight.operators.rules import RuleBook


class ReportContext:
    """Lazily built, shared DataFrames of one run (cohort, attempts, replies).

    Nothing is computed until an action runs; with ``persist=True`` the
    cohort and the classified attempt table are persisted (memory and disk) so
    the many features of the full report read them once instead of rescanning
    the sources. A lost executor's blocks are recomputed from lineage.
    """

    def __init__(self, sources, request: ReportRequest, persist: bool = False, cascade: bool = False,
                 materialize: bool = False, stand_in: bool = True):
        self.sources = sources
        self.request = request
        self.persist = persist
        # With ``materialize``, shared inputs are written once as Parquet tables in the cluster's
        # shared folder and read back: lineage is cut, every feature plans from a small scan,
        # and a lost executor re-reads the table instead of recomputing the classification.
        self.materialize = materialize
        # With ``cascade``, attempts also carry the keyword-cascade labels (``dispo_*``) the report shows.
        self.cascade = cascade
        # With ``stand_in``, they carry the labels that come from looking up their own text.
        self.stand_in = stand_in
        self._persisted: list[DataFrame] = []

    def _keep(self, df: DataFrame, name: str = "stage") -> DataFrame:
        if self.materialize:
            from duesight.sources.sinks import has_shared_dir, run_dir, write_table

            if has_shared_dir(df.sparkSession):
                return write_table(df, run_dir(df.sparkSession, name))
            # No shared folder configured: keep the stage in executor memory and disk instead.
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._persisted.append(df)
            return df
        if self.persist:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._persisted.append(df)
        return df

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    @cached_property
    def rules(self) -> RuleBook:
        return RuleBook.from_sources(self.sources)

    @cached_property
    def cohort(self) -> DataFrame:
        return self._keep(account_cohort(self.sources, self.request), "cohort")

    @cached_property
    def cohort_loans(self) -> DataFrame:
        return self.cohort.select("loan_mst_id")

    @cached_property
    def all_attempts(self) -> DataFrame:
        """Period attempts of any loan with the labels that this run needs, including voice
        calls without a call id (``logged`` false), which only the voice summary counts."""
        labelled = at.period_attempts(self.sources, self.request, with_unlogged=True)
        if self.stand_in:
            labelled = at.with_stand_in_labels(labelled, self.rules)
        if self.cascade:
            from duesight.operators.classify import with_cascade_labels

            labelled = with_cascade_labels(labelled, self.rules, self.request.brief_settlement_seconds)
        return self._keep(labelled, "classified_attempts")

    @cached_property
    def period_attempts(self) -> DataFrame:
        """Eligible period attempts of any loan. Per-loan features aggregate this and
        then keep cohort loans, so a hot loan is combined map-side first."""
        return self.all_attempts.where(F.col("logged"))

    @cached_property
    def attempts(self) -> DataFrame:
        """Eligible period attempts on cohort loans (the attempt log, wide and labelled)."""
        return at.restrict_to_cohort(self.period_attempts, self.cohort)

    def per_loan(self, df: DataFrame) -> DataFrame:
        """Keep the cohort's loans of a per-loan aggregate."""
        return at.keep_cohort_keys(df, self.cohort)

    @cached_property
    def plain_attempts(self) -> DataFrame:
        """Eligible period attempts of any loan without labels, for features that read no label.

        When the run keeps a shared labelled table, that table serves here too, so the
        sources are still scanned once.
        """
        if self.materialize or self.persist:
            return self.period_attempts
        return at.period_attempts(self.sources, self.request)

    @cached_property
    def plain_cohort_attempts(self) -> DataFrame:
        """Eligible period attempts on cohort loans, without labels."""
        return at.restrict_to_cohort(self.plain_attempts, self.cohort)

    def channel(self, name: str) -> DataFrame:
        return self.plain_cohort_attempts.where(F.col("channel") == name)

    @cached_property
    def voice(self) -> DataFrame:
        return self.channel(at.VOICE)

    @cached_property
    def whatsapp(self) -> DataFrame:
        return self.channel(at.WHATSAPP)

    @cached_property
    def blaster(self) -> DataFrame:
        return self.channel(at.BLASTER)

    @cached_property
    def voice_flags(self) -> DataFrame:
        return rs.voice_response_flags(self.sources["attempt_responses"], self.voice, self.request)

    @cached_property
    def whatsapp_flags(self) -> DataFrame:
        return rs.whatsapp_response_flags(self.sources["attempt_responses"], self.whatsapp, self.request)

    @cached_property
    def period_responses(self) -> DataFrame:
        return rs.period_responses(self.sources["attempt_responses"], self.cohort, self.voice, self.request)

    @cached_property
    def promise_counts(self) -> DataFrame:
        return rs.promise_counts(self.period_responses, self.request)

    @cached_property
    def latest_response(self) -> DataFrame:
        return rs.latest_response(self.period_responses)
