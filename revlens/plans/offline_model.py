"""An offline stand-in for the hosted aspect model.

When no model endpoint is reachable, reviews can still be enriched by cue
matching on the normalized text: each aspect has cue words, and the words
following a cue decide its polarity (negative cues win, then positive cues,
else neutral). It emits the same response envelope a hosted model returns,
so its output goes through the same unwrap, repair and validation path.

This is a rough baseline: it knows no sarcasm, little dialect and no
context beyond a few words. Cue words are written in their normalized form
(as produced by the Arabic fold used for storage).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.taxonomy import ASPECTS, NEGATIVE, NEUTRAL, POSITIVE

# Cue words per aspect, in taxonomy order (normalized spelling).
ASPECT_CUES = {
    ASPECTS[0]: ("نظيف", "نظافه", "وسخ", "متسخ", "الحمامات", "ريحه"),
    ASPECTS[1]: ("جوده", "جودتها", "المعدات", "مستواها"),
    ASPECTS[2]: ("الموظف", "الموظفين", "المدرب", "المدربين", "الكابتن"),
    ASPECTS[3]: ("خدمه العملاء", "الاستقبال", "استفساري"),
    ASPECTS[4]: ("زحمه", "زحام", "مزدحم", "انتظرت"),
    ASPECTS[5]: ("سعره", "الاسعار", "الاشتراك", "غالي", "رخيص"),
    ASPECTS[6]: ("الموقع", "المواقف", "الطريق"),
    ASPECTS[7]: ("الصيانه", "خربان", "عطلان", "معطل"),
    ASPECTS[8]: ("ساونا", "مسبح", "غرف تبديل", "المرافق"),
    ASPECTS[9]: ("الحصص", "تنوع", "متنوعه", "خيارات"),
    ASPECTS[10]: ("يقفلون", "يفتحون", "الدوام", "ساعات العمل"),
}
NEGATIVE_CUES = ("غير", "ما فيه", "ما ساعد", "ولا احد", "بعيد", "صعب", "خربان", "ضيقه", "قديمه", "ضعيف",
                 "مبالغ", "غالي", "شديده", "وسخ", "متضايق", "بدري", "سيء", "للاسف", "عطلان")
POSITIVE_CUES = ("نظيف", "ممتاز", "ممتازه", "مناسب", "سهل", "متوفره", "متعاونين", "محترمين", "بسرعه", "عاليه",
                 "مستمره", "شغاله", "متنوعه", "كثيره", "رائع", "حلو")

# A cue and up to four following words form the span its polarity is read from.
_FOLLOWING = r"((?:\s+\S+){0,4})"


def _alternation(words) -> str:
    return "|".join(sorted(words, key=len, reverse=True))


def offline_mentions(text):
    """ARRAY<STRUCT<aspect, polarity>> for a normalized text column."""
    neg = _alternation(NEGATIVE_CUES)
    pos = _alternation(POSITIVE_CUES)

    def mention(aspect):
        return lambda span: F.struct(
            F.lit(aspect).alias("aspect"),
            F.when(span.rlike(neg), F.lit(NEGATIVE)).when(span.rlike(pos), F.lit(POSITIVE))
            .otherwise(F.lit(NEUTRAL)).alias("polarity"))

    per_aspect = []
    for aspect, cues in ASPECT_CUES.items():
        spans = F.regexp_extract_all(text, F.lit(f"(?:{_alternation(cues)}){_FOLLOWING}"), 0)
        per_aspect.append(F.transform(spans, mention(aspect)))
    return F.flatten(F.array(*per_aspect))


def offline_responses(requests: DataFrame) -> DataFrame:
    """Raw responses (review_id, http_status, body) in the hosted model's
    envelope, computed natively from ``normalized_text``."""
    text = F.to_json(offline_mentions(F.coalesce(F.col("normalized_text"), F.lit(""))))
    envelope = F.struct(F.array(F.struct(F.struct(F.array(F.struct(text.alias("text"))).alias("parts"))
                                         .alias("content"))).alias("candidates"))
    return requests.select("review_id", F.lit(200).alias("http_status"), F.to_json(envelope).alias("body"))
