"""Map posts using the mappings, rules and run time of a single run."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crawlweave.functions import json_values, metrics, payload, sql
from crawlweave.mapping.config import Field, FieldMapping, MappingCatalog, read_mappings
from crawlweave.mapping.mapper import map_posts
from crawlweave.mapping.rules import Rules, standard_rules
from crawlweave.operators.text_scores import (
    inline_lexicon,
    with_joined_scores,
    with_inline_scores,
)
from crawlweave.platforms import Platform, by_platform
from crawlweave.session import ScratchSpace, materialize
from crawlweave.settings import CURRENT_SCHEMA_VERSION
from crawlweave.sources.json_documents import with_parsed_json
from crawlweave.sources.lexicon import read_lexicon

_TEXT_COMPUTATIONS = {"detect_language", "calculate_sentiment"}


def _main_text(posts: DataFrame) -> str:
    return metrics.main_text(metrics.PostFields(posts.columns))


@dataclass(frozen=True)
class PostMapper:
    """Maps the posts of any supported platform under one schema version."""

    catalog: MappingCatalog
    rules: Rules
    run_time: datetime
    version: str = CURRENT_SCHEMA_VERSION
    lexicon: DataFrame | None = None
    lexicon_entry: str | None = None
    scratch: ScratchSpace | None = None
    stage_results: bool = False

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        run_time: datetime,
        version: str = CURRENT_SCHEMA_VERSION,
        score_text: bool = False,
    ) -> "PostMapper":
        """Load the configuration. With ``score_text``, language and sentiment use the lexicon table if it exists."""
        lexicon = read_lexicon(spark, data_dir) if score_text else None
        lexicon_entry = inline_lexicon(lexicon) if score_text else None
        return cls(
            read_mappings(spark, data_dir),
            standard_rules(run_time),
            run_time,
            version,
            lexicon,
            lexicon_entry,
        )

    def with_rules(self, rules: Rules) -> "PostMapper":
        return replace(self, rules=rules)

    def staging_in(
        self, scratch: ScratchSpace, read_once: bool = False
    ) -> "PostMapper":
        """Return a mapper whose results are valid for the lifetime of the scratch space.

        Unless ``read_once`` is set, the results are staged so that they are cheap to reread.
        """
        return replace(self, scratch=scratch, stage_results=not read_once)

    def mapping(self, platform: Platform) -> FieldMapping:
        return self.catalog.get(platform.name, self.version)

    def value(self, platform: Platform, target_field: str) -> str:
        """Return the payload expression for one mapped field."""
        return self.rules.mapped(self.mapping(platform)[target_field])

    def common_value(self, name: str) -> str:
        """Return the payload expression for a cross-platform field name; null for platforms without that field."""
        return by_platform(
            lambda platform: (
                self.value(platform, platform.columns[name])
                if name in platform.columns
                else "NULL"
            )
        )

    def map(
        self,
        records: DataFrame,
        platform: Platform,
        passthrough_columns: Sequence[str] = (),
        extra: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Filter the records to this platform and apply its full mapping. Each payload is parsed once."""
        platform_df = records.filter(f"platform = '{platform.name}'")
        mapping = self.mapping(platform)
        score_fn = self._score_in_place if self._scores_text(mapping.computed) else None
        if score_fn and not self.lexicon_entry:
            return map_posts(
                platform_df,
                mapping,
                self.rules,
                self.run_time,
                passthrough_columns,
                extra,
                self._score_by_join,
            )
        posts = map_posts(
            platform_df,
            mapping,
            self.rules,
            self.run_time,
            passthrough_columns,
            extra,
            score_fn,
        )
        return self.scratch.stage(posts, "mapped") if self.stage_results else posts

    def _score_in_place(self, posts: DataFrame) -> DataFrame:
        return with_inline_scores(posts, _main_text(posts), self.lexicon_entry)

    def _score_by_join(self, posts: DataFrame) -> DataFrame:
        """Stage the mapped posts and score their text with a join. Used when the lexicon is too large to inline."""
        stage = self.scratch.stage if self.scratch else materialize
        staged_df = stage(
            posts.selectExpr("*", "monotonically_increasing_id() AS _serial"), "mapped"
        )
        text_df = staged_df.selectExpr(
            "_serial", f"{_main_text(staged_df)} AS post_text"
        )
        return staged_df.join(
            stage(with_joined_scores(text_df, self.lexicon), "text-scores"),
            "_serial",
            "left",
        )

    def with_computed_fields(self, df: DataFrame, platform: Platform) -> DataFrame:
        """Add any missing computed fields to a platform's stored rows."""
        missing_fields = [
            field
            for field in self.mapping(platform).computed
            if field.target_field not in df.columns
        ]
        input_columns = list(map(sql.identifier, df.columns))
        if self._scores_text(missing_fields) and self.lexicon_entry:
            df = self._score_in_place(df)
        elif self._scores_text(missing_fields):
            text_df = df.selectExpr("row_id", f"{_main_text(df)} AS post_text")
            df = df.join(with_joined_scores(text_df, self.lexicon), "row_id", "left")
        parsed_attachments = metrics.parsed_column_name("attachments")
        post = metrics.PostFields(
            [*df.columns, parsed_attachments]
            if "attachments" in df.columns
            else df.columns
        )
        computed_exprs = [
            f"{self.rules.computed(field, post)} AS {sql.identifier(field.target_field)}"
            for field in missing_fields
        ]
        if any(parsed_attachments in expression for expression in computed_exprs):
            df = with_parsed_json(
                df, parsed_attachments, "attachments", "array<variant>"
            )
        return df.selectExpr(*input_columns, *computed_exprs)

    def _scores_text(self, fields: Iterable[Field]) -> bool:
        return self.lexicon is not None and any(
            field.computation in _TEXT_COMPUTATIONS for field in fields
        )


class RawFields(metrics.PostFields):
    """A post's mapped fields, read directly from its payload."""

    def __init__(self, mapper: PostMapper, platform: Platform):
        super().__init__(
            field.target_field for field in mapper.mapping(platform).sourced
        )
        self._mapper, self._platform = mapper, platform

    def __getitem__(self, name: str) -> str:
        return self._mapper.value(self._platform, name) if name in self else "NULL"

    def elements(self, name: str) -> str:
        if name not in self:
            return super().elements(name)
        source = payload.value(self._mapper.mapping(self._platform)[name].source_field)
        return f"coalesce({json_values.elements(source)}, {super().elements(name)})"
