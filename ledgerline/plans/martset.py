"""Lazily built finance marts over one ledger, with shared intermediates.

Several marts derive from the same per-(user, month, category) pre-aggregate
of the distinct transactions.  When a job needs more than one of them, the
pre-aggregate is written once into the job's work folder and every mart reads
it back, so the raw transactions are scanned, deduplicated and shuffled once
per job instead of once per mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from ledgerline.operators import context as ctx
from ledgerline.operators import marts
from ledgerline.sources import Ledger
from ledgerline.sources.workspace import new_work_dir


class MartSet:
    """The marts of one ledger.

    ``materialize=True`` writes the shared pre-aggregate to a fresh work
    folder under the checkpoint directory on first use.
    """

    def __init__(self, ledger: Ledger, materialize: bool = False, work_dir: str | None = None):
        self.ledger = ledger
        self.spark = ledger.spark
        self.materialize = materialize
        self._work_dir = work_dir
        self._cache: dict[str, DataFrame] = {}

    @property
    def work_dir(self) -> str:
        if self._work_dir is None:
            self._work_dir = new_work_dir(self.spark, "marts")
        return self._work_dir

    def _written(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.work_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def keep(self, part: str, df: DataFrame) -> None:
        """Use ``df`` as the mart ``part`` from now on, for one that has been written."""
        self._cache[part] = df

    def prepare(self) -> None:
        """Build (and, when materializing, write) the shared pre-aggregate now."""
        self.user_category_months

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def user_category_months(self) -> DataFrame:
        def build() -> DataFrame:
            src = self.ledger
            df = marts.user_category_months(src.transactions, src.accounts, src.categories)
            return self._written("user_category_months", df) if self.materialize else df

        return self._get("user_category_months", build)

    @property
    def spending(self) -> DataFrame:
        return self._get("spending", lambda: marts.spending_from(self.user_category_months))

    @property
    def cashflow(self) -> DataFrame:
        return self._get("cashflow", lambda: marts.cashflow_from(self.user_category_months))

    @property
    def net_worth(self) -> DataFrame:
        src = self.ledger
        return self._get("net_worth", lambda: marts.net_worth_monthly(src.account_balances, src.accounts))

    @property
    def variance(self) -> DataFrame:
        return self._get("variance", lambda: marts.budget_variance(self.ledger.budgets, self.spending))

    @property
    def peers(self) -> DataFrame:
        return self._get("peers", lambda: marts.peer_comparison(self.cashflow, self.ledger.users))

    @property
    def latest(self) -> Column:
        return ctx.latest_month_value(self.cashflow)

    @property
    def context(self) -> DataFrame:
        src = self.ledger
        return self._get(
            "context",
            lambda: ctx.user_context(
                src.users, self.cashflow, self.spending, self.variance, self.net_worth, self.peers, src.categories
            ),
        )
