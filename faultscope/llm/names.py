"""Given names by gender and script, and capitalised words that make the words before them no person."""

from __future__ import annotations

GIVEN_NAMES = tuple(tuple(dict.fromkeys(names.split())) for names in (
    """Abigail Ada Adriana Agnes Aisha Alexandra Alice Alicia Alina Allison Amanda Amber Amelia Amelie Amy Ana Andrea Angela Angelika
    Anita Anja Anke Ann Anna Anne Annette Annika Antonia Ashley Astrid Audrey Ava Barbara Beatrice Beatriz Bettina Betty Beverly Birgit
    Brenda Brigitte Britta Camila Camille Carla Carmen Carol Carolina Caroline Carolyn Catherine Cecilia Chantal Charlotte Cheryl Chiara
    Chloe Christa Christina Christine Claire Clara Claudia Colette Cornelia Cristina Cynthia Dagmar Daniela Danielle Deborah Debra Denise
    Diana Diane Dolores Donna Doris Dorothy Edith Elena Eleanor Elisa Elisabeth Elise Elizabeth Elke Ella Ellen Elsa Emily Emma Erika Esther
    Eva Evelyn Fatima Fernanda Fiona Florence Franziska Frances Francesca Françoise Gabriela Gabriele Gabrielle Geneviève Gerda Gisela Giulia
    Gloria Greta Hannah Hanna Harper Heather Heidi Heike Helen Helena Helga Hélène Ida Ilse Inès Ines Inge Ingrid Irene Iris Isabel Isabella
    Isabelle Jacqueline Jana Jane Janet Janice Jasmin Jean Jennifer Jessica Joan Johanna Josefina Joyce Juana Judith Judy Julia Juliane Julie
    Juliette Karen Karin Katharina Katherine Kathleen Kathryn Katja Katrin Kelly Kerstin Kimberly Kristina Lara Laura Lauren Lea Lena Leonie
    Lily Linda Lisa Louise Lucia Lucía Lucie Lucy Luisa Madison Magdalena Maike Manuela Margaret Margarita Maria María Marie Marion Marta
    Martha Martina Martine Mary Mathilde Megan Melanie Melissa Mia Michelle Mila Monica Monika Monique Nadine Nancy Natalia Natalie Nathalie
    Nicole Nina Nora Odile Olga Olivia Pamela Patricia Paula Pauline Petra Pilar Priya Rachel Raquel Rebecca Regina Renate Rita Roberta Rocío
    Rosa Ruth Sabine Samantha Sandra Sara Sarah Sharon Shirley Silke Silvia Simone Sofia Sofía Sophia Sophie Stefanie Stephanie Susan Susana
    Susanne Sylvia Sylvie Tamara Tanja Teresa Theresa Ulrike Ursula Ute Valentina Valerie Vanessa Vera Verónica Veronika Victoria Virginia
    Virginie Viviane Wendy Yolanda Yvonne Zoe Grace Rose Hope Faith April June May""",
    """Aaron Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alex Alexander Alexandre Alfred Ali Álvaro Andreas Andrés Andrew Angelo
    Anthony Antoine Antonio Armin Arnold Arthur Austin Axel Ben Benjamin Benoît Bernard Bernd Bernhard Björn Bob Brandon Brian Bruce Bruno
    Bryan Carl Carlos Charles Christian Christoph Christophe Christopher Claude Claus Craig Damien Dan Daniel David Dennis Detlef Didier Diego
    Dieter Dietmar Dirk Dominic Dominik Donald Douglas Dylan Eduardo Edward Elias Elijah Emil Emilio Emmanuel Enrique Eric Erich Erik Ernst
    Ethan Étienne Eugene Fabian Felipe Felix Ferdinand Fernando Florian Francis Francisco François Frank Franz Fred Frédéric Friedrich Fritz
    Gabriel Gary Georg George Gerald Gérard Gerhard Gilles Giovanni Giuseppe Gonzalo Gregor Gregory Guillaume Guillermo Günter Günther Guy
    Hans Harald Harold Harry Hartmut Heinrich Heinz Helmut Henri Henrik Henry Herbert Hermann Holger Horst Hubert Hugo Ian Ignacio Ingo Isaac
    Ivan Jack Jacob Jacques Jaime Jakob James Jan Jason Javier Jeffrey Jens Jeremy Jerry Jesse Jesús Joachim Joe Joel Johann Johannes John
    Jonas Jonathan Jordan Jorge Jörg José Jose Josef Joseph Joshua Juan Julian Julien Jürgen Justin Kai Karl Keith Kenneth Kevin Klaus Konrad
    Kurt Kyle Larry Lars Laurent Lawrence Leo Leon Liam Logan Lothar Louis Luc Luca Lucas Ludwig Luis Lukas Luke Manfred Manuel Marc Marcel
    Marco Marcus Mario Markus Martin Marvin Mason Mateo Matthew Matthias Maurice Max Maximilian Michael Michel Miguel Mike Mohamed Mohammed
    Moritz Muhammad Nathan Nicholas Nicolas Niklas Nils Noah Norbert Olaf Oliver Olivier Oscar Otto Pablo Pascal Patrick Paul Pedro Peter Philip
    Philipp Philippe Pierre Rafael Rainer Ralf Ralph Ramón Raúl Raymond Reinhard René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf
    Ronald Roy Rüdiger Rudolf Russell Ryan Samuel Scott Sean Sebastian Sergio Siegfried Simon Stefan Stephan Stephen Steven Sven Terry Théo
    Theodor Thierry Thomas Thorsten Tim Timothy Tobias Tom Torsten Tyler Udo Ulrich Uwe Victor Vincent Volker Walter Wayne Werner Wilhelm
    William Wolfgang Xavier Yves Zachary Will Mark Bill Grant""",
    """Александра Алина Алла Анастасия Анна Валентина Валерия Вера Виктория Галина Дарья Евгения Екатерина Елена Елизавета Жанна Зинаида
    Ирина Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталья Нина Оксана Ольга Полина Раиса Светлана София
    Тамара Татьяна Юлия Яна""",
    """Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Вячеслав Геннадий
    Георгий Григорий Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман
    Руслан Сергей Станислав Степан Фёдор Юрий Ярослав""",
))
# Given names that are also common words: alone they may be no name.
ALSO_WORDS = "Grace Rose Hope Faith April June May Will Mark Bill Grant".split()
NO_SURNAMES = """A An And Are As At But By Can Did Do Does For From Had Has Have He Her His How If In Is It Its No Not Of On Or Our She So That The
    Their Then There They This To Was We Were What When Where Who Why Will With You Your
    Aber Als Am Auch Auf Aus Bei Das Dem Den Der Des Die Ein Eine Er Es Für Hat Ich Im Ist Mit Nach Nicht Sie Sind Und Uns Von War Wenn Wie Wir Zu
    Au Aux Ce Dans De Des Du Elle En Est Et Il Ils Je La Le Les Mais Nous Ou Par Pas Pour Que Qui Sur Un Une Vous
    Al Como Con Del El Ella Ellos Las Los No Para Pero Por Se Si Sin Su Una Y Yo
    А Без В Во Где Для До Его Если За И Из Или Их К Как На Не Но О Об Он Она Они От По При С Со Так То Что Это Я
    Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March July August September October November December
    Mr Mrs Ms Miss Dr Prof Professor Herr Frau
    Academy Airport Application Arena Avenue Award Awards Bay Beach Boulevard Bridge Building Castle Cathedral Center Centre Church City
    Clinic College Council County Court Creek Declaration District Falls Festival Foundation Gallery Garden Gardens Harbor Harbour Highway
    Hospital Hotel Institute Island Islands Junction Lake Library Memorial Mountain Mountains Museum Observatory Office Park Peninsula
    Port Prison Program Programme Proposal Province Public Railway Region River Road School Square Stadium State Station Street Terminal
    Theatre Theater Tower Township Tunnel University Valley Village Zoo
    Allee Bahnhof Brücke Flughafen Gasse Kirche Krankenhaus Platz Schule Straße Universität Aéroport Gare Aeropuerto Estación""".split()


def any_of(words: list[str] | tuple[str, ...]) -> str:
    """A pattern for one of ``words``, the longest first, that branches letter by letter."""
    by_letter: dict[str, list[str]] = {}
    for word in words:
        by_letter.setdefault(word[:1], []).append(word[1:])
    branches = [first + any_of(rest) for first, rest in by_letter.items() if first]
    if not branches:
        return ""
    return "(?:" + "|".join(branches) + ")" + ("?" if "" in by_letter else "")
