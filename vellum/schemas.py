"""Declared schemas of the stored entities.

Jobs read these entities from Parquet with their stored schema; the DDL here
is used to build typed empty frames and to check inputs from other connectors.
"""

from __future__ import annotations

from pyspark.sql import types as T

TAXONOMY = ("struct<taxonomyId:string,classId:string,subjectId:string,topicId:string,"
            "subtopicId:string,supertopicId:string,conceptId:string>")
CUSTOM_TAG = "struct<tag_name:string,value:string,tag_type:string>"
HASHTAG = "struct<hashTagId:string,description:string>"
OLD_TAG = "struct<name:string,value:string>"
CONTENT = ("struct<language:int,questionNature:int,answer:string,hasTextSolution:boolean,"
           "questionStem:struct<text:string>,options:array<struct<text:string>>,"
           "mismatched:boolean,learningObjectives:array<string>,displayAnswer:string,"
           "displayOptions:string>")
VIDEO = "struct<vTag:string,vTag2:string,vTagType:int,language:int,videoPath:string>"

QUESTION_DOCS = (
    "_id string, questionId string, oldQuestionId bigint, version bigint, status int, type int, "
    "qnsLevel int, session bigint, source int, sourceCenter string, uniqueIdentifier string, "
    "questionIdentifier string, hasVideoSolution boolean, videoSolutionPaperCode string, "
    "dirtyLevel int, isPractice int, isSingleCorrect int, facultyBy string, extraInfo string, "
    "duplicacyStatus int, questionQualityStatus int, createdAt bigint, updatedAt bigint, "
    f"content array<{CONTENT}>, taxonomyData array<{TAXONOMY}>, oldTags array<{OLD_TAG}>, "
    f"customTags array<{CUSTOM_TAG}>, hashTags array<{HASHTAG}>"
)

SOLUTION_DOCS = (
    "_id string, questionId string, versionId bigint, oldQuestionId bigint, "
    "textSolutions array<struct<language:int,text:string>>, "
    f"videoSolutions array<{VIDEO}>, structuredTextSolutions array<string>, "
    "createdAt bigint, updatedAt bigint"
)

LEGACY_QUESTIONS = (
    "id bigint, type bigint, center_info_id bigint, dirty_level int, is_practice int, "
    "video_solution_papercode string, source_material string, faculty_by string, "
    "extra_info string, duplicacy_status string, vtag string, vtag_type string"
)

LEGACY_CONTENT = (
    "qns_id bigint, language int, learning_objective string, mismatched string, "
    "display_answer string, display_options string, solution string"
)

SECTION_INFO = (
    "id bigint, paper_id bigint, parent_id bigint, sequence_id bigint, type string, "
    "omr_section string, marks_per_question double, neg_marks_per_question double, "
    "partial_marks_per_question double, partial_neg_marks_per_question double"
)

VERSION_POINTERS = "key string, position int, value string"
TAG_REQUESTS = ("input_pos bigint, file_name string, old_question_id string, "
                "custom_tag_name string, v_tag string, v_tag2 string")
UPLOAD_LINES = "file_name string, line_no bigint, line string"


def struct_type(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType without a session."""
    return T._parse_datatype_string(ddl)
